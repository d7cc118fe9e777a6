"""Facts: driver shifts from waybills, card payments and ride facts.

Ride facts come from folding each order's car status events: every event sees
the next two of its ride (by ``movement_id``); finished and cancelled patterns
become facts, the driver is the one whose shift on that car covers the car's
arrival, and orders entered twice are removed by their identical
(arrival, end, plate).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwh.functions.keys import clean_plate
from fleetwh.functions.time import hour_index, wall_time
from fleetwh.operators.incremental import fetch_new_files, high_watermark, lookback_scan, new_files, rows_of_keys
from fleetwh.operators.lineage import materialize
from fleetwh.operators.numbering import number_rows
from fleetwh.operators.store import TableStore
from fleetwh.operators.temporal import interval_lookup
from fleetwh.sources.payments import FILE_KEY, PaymentBatch, parse_payment_lines
from fleetwh.sources.tables import read_source
from fleetwh.sources.waybills import WaybillBatch, parse_waybill_files

INCREMENTAL_CUT = dt.datetime(2024, 1, 15)

FACT_PAYMENTS_COLUMNS = ["transaction_id", "transaction_dt", "card_num", "transaction_amt", "source_file"]
PAYMENT_ORDER = ["transaction_dt", "card_num", "transaction_amt", "source_file", "line_no"]
FACT_RIDES_COLUMNS = [
    "ride_id", "point_from_txt", "point_to_txt", "distance_val", "price_amt", "client_phone_num",
    "driver_pers_num", "car_plate_num", "ride_arrival_dt", "ride_start_dt", "ride_end_dt",
]
# What the payments of clients are compared with.
CLIENT_RIDE_COLUMNS = ["ride_id", "price_amt", "client_phone_num", "ride_arrival_dt", "ride_start_dt"]
DUPLICATE_KEY = ["ride_arrival_dt", "ride_end_dt", "car_plate_num"]
ORDER_LOOKBACK = dt.timedelta(hours=1)
SHIFT_LOOKBACK = dt.timedelta(days=1)


# --- waybills ---------------------------------------------------------------

def waybill_batch(spark: SparkSession, source_dir: str) -> WaybillBatch:
    """Parsed shifts and quarantined files of every landed waybill file."""
    return parse_waybill_files(read_source(spark, source_dir, "waybill_files"))


def fact_waybills_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver shifts parsed from every landed waybill file (earliest copy of each name)."""
    return waybill_batch(spark, source_dir).fact()


def load_new_waybills(store: TableStore, files: DataFrame) -> DataFrame:
    """Append shifts of files whose waybill number the fact lacks; quarantine bad files.

    A name once loaded is never loaded again, even when a later copy differs.
    """
    if store.exists("fact_waybills"):
        loaded = store.read("fact_waybills").select(F.concat("waybill_num", F.lit(".xml")).alias("file_name"))
        files = fetch_new_files(files, loaded, "file_name", "landed_at")
    batch = parse_waybill_files(files)
    store.write(append={"waybill_quarantine": batch.quarantine, "fact_waybills": batch.fact()})
    return store.read("fact_waybills")


def fact_waybills_incremental(spark: SparkSession, source_dir: str, cut: dt.datetime = INCREMENTAL_CUT) -> DataFrame:
    """Load waybills that landed before ``cut``, then restart and load the files still missing."""
    files = read_source(spark, source_dir, "waybill_files")
    store = TableStore(spark)
    load_new_waybills(store, files.where(F.col("landed_at") < wall_time(cut)))
    return load_new_waybills(store, files)


def waybill_file_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Waybill files that yield no shift, with the reason: empty, malformed or incomplete."""
    return waybill_batch(spark, source_dir).quarantine


# --- payments ---------------------------------------------------------------

def payment_batch(spark: SparkSession, source_dir: str) -> PaymentBatch:
    """Parsed transactions, quarantined lines and first-copy lines of every payment file."""
    return parse_payment_lines(read_source(spark, source_dir, "payment_lines"))


def number_payments(payments: DataFrame, start: int = 0) -> DataFrame:
    order = [F.col(c).asc_nulls_first() for c in PAYMENT_ORDER]
    return number_rows(payments, order, "transaction_id", start)


def fact_payments(batch: PaymentBatch, start: int = 0) -> DataFrame:
    return number_payments(batch.payments.select(*PAYMENT_ORDER), start).select(*FACT_PAYMENTS_COLUMNS)


def fact_payments_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card transactions from every landed payment file, numbered 1..n in time order."""
    return fact_payments(payment_batch(spark, source_dir))


def load_new_payment_files(store: TableStore, lines: DataFrame) -> DataFrame:
    """Append transactions of payment files not loaded before, continuing the ids."""
    if store.exists("payment_files_loaded"):
        lines = new_files(lines, store.read("payment_files_loaded"), FILE_KEY)
    batch = parse_payment_lines(lines)
    start = high_watermark(store.read("fact_payments"), "transaction_id") if store.exists("fact_payments") else None
    store.write(append={
        "payment_quarantine": batch.quarantine,
        "fact_payments": fact_payments(batch, start or 0),
        "payment_files_loaded": lines.select(*FILE_KEY).distinct(),
    })
    return store.read("fact_payments")


def fact_payments_incremental(spark: SparkSession, source_dir: str, cut: dt.datetime = INCREMENTAL_CUT) -> DataFrame:
    """Load payment files first landed before ``cut``, then restart and load the rest."""
    lines = read_source(spark, source_dir, "payment_lines")
    first = lines.groupBy(*FILE_KEY).agg(F.min("landed_at").alias("_first"))
    early = lines.join(first.where(F.col("_first") < wall_time(cut)).select(*FILE_KEY), FILE_KEY, "left_semi")
    store = TableStore(spark)
    load_new_payment_files(store, early)
    return load_new_payment_files(store, lines)


def payment_line_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment lines rejected by the parser, with the reason: fields, timestamp or amount."""
    return payment_batch(spark, source_dir).quarantine


# --- rides ------------------------------------------------------------------

def ride_event_sequences_of(movement: DataFrame, rides: DataFrame) -> DataFrame:
    """Each distinct event beside the next two events of its ride, joined to its order.

    Events are partitioned by ride and sorted once: removing exact copies, the
    per-ride window and the join to orders all reuse that order.
    """
    return event_sequences(distinct_events(movement), rides)


def distinct_events(movement: DataFrame) -> DataFrame:
    """The event log without exact copies, by ride and ``movement_id``.

    Copies of an event follow each other in this order, so a task need not
    remember all events it has seen.
    """
    every = ["ride", "movement_id", *(c for c in movement.columns if c not in ("ride", "movement_id"))]
    copy = F.row_number().over(Window.partitionBy(*every).orderBy("movement_id"))
    return movement.repartition("ride").withColumn("_copy", copy).where("_copy = 1").drop("_copy")


def event_sequences(events: DataFrame, rides: DataFrame, states: tuple[str, ...] = ()) -> DataFrame:
    """Events beside the next two of their ride. Where ``events`` holds several states of
    a ride, told apart by the columns ``states``, each state is a sequence of its own."""
    orders = rides.select(
        F.col("ride_id").alias("_order_id"),
        F.col("dt").alias("issue_dt"),
        F.col("point_from").alias("point_from_txt"),
        F.col("point_to").alias("point_to_txt"),
        F.col("distance").alias("distance_val"),
        F.col("price").alias("price_amt"),
        F.col("client_phone").alias("client_phone_num"),
    )
    w = Window.partitionBy("ride", *states).orderBy("movement_id")
    # Orders join last: the window then sorts events only, not long addresses.
    sequences = events.select(
        *states,
        "ride", "movement_id", "car_plate_num",
        F.col("event").alias("first_event"),
        F.lead("event", 1).over(w).alias("second_event"),
        F.lead("event", 2).over(w).alias("third_event"),
        F.col("dt").alias("ride_arrival_dt"),
        F.lead("dt", 1).over(w).alias("ride_start_dt"),
        F.lead("dt", 2).over(w).alias("ride_end_dt"),
    )
    return sequences.join(orders, sequences["ride"] == orders["_order_id"]).drop("_order_id")


def fold_ride_events(seq: DataFrame, states: tuple[str, ...] = ()) -> DataFrame:
    """Turn event triples into ride facts (``ride`` and ``movement_id`` kept for numbering, ``states`` as they are).

    A triple is dropped when it has no second event, or is (BEGIN, END, -) or
    (READY, BEGIN, -). When the second event is CANCEL the ride never started:
    its start is NULL and it ends at the cancellation.
    """
    e1, e2, e3 = F.col("first_event"), F.col("second_event"), F.col("third_event")
    unfinished = ((e1 == "BEGIN") & (e2 == "END") & e3.isNull()) | ((e1 == "READY") & (e2 == "BEGIN") & e3.isNull())
    cancelled = e2 == "CANCEL"
    return seq.where(e2.isNotNull() & ~unfinished).select(
        *states,
        "ride", "movement_id", "issue_dt",
        "point_from_txt", "point_to_txt", "distance_val", "price_amt", "client_phone_num",
        clean_plate("car_plate_num").alias("car_plate_num"),
        "ride_arrival_dt",
        F.when(cancelled, F.lit(None)).otherwise(F.col("ride_start_dt")).alias("ride_start_dt"),
        F.when(cancelled, F.col("ride_start_dt")).otherwise(F.col("ride_end_dt")).alias("ride_end_dt"),
    )


def number_facts(facts: DataFrame, start: int = 0) -> DataFrame:
    """Ride ids in (order id, first event id) order, continuing after ``start``."""
    return number_rows(facts, [F.col("ride"), F.col("movement_id")], "ride_id", start)


def drop_replays(facts: DataFrame) -> DataFrame:
    """Keep, per identical (arrival, end, plate) with NULLs equal, the lowest ride id.

    Adds ``arrival_hour``. Facts are partitioned by car and hour, which brings copies
    together and is what ``covering_shift`` needs, so both take one shuffle.
    """
    facts = facts.withColumn("arrival_hour", hour_index("ride_arrival_dt")).repartition("car_plate_num", "arrival_hour")
    w = Window.partitionBy("car_plate_num", "arrival_hour", "ride_arrival_dt", "ride_end_dt").orderBy("ride_id")
    return facts.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def replayed_facts(facts: DataFrame) -> DataFrame:
    """Facts removed as replays, beside the id kept for their group."""
    w = Window.partitionBy(*DUPLICATE_KEY).orderBy("ride_id")
    return (
        facts.withColumn("_copy", F.row_number().over(w))
        .withColumn("kept_ride_id", F.first("ride_id").over(w))
        .where(F.col("_copy") > 1)
        .select("ride_id", "kept_ride_id", *DUPLICATE_KEY)
    )


def covering_shift(facts: DataFrame, shifts: DataFrame, with_replays: DataFrame) -> DataFrame:
    """The shift on the car that covers each arrival, bounds inclusive, as struct
    ``_shift`` (``waybill_num``, ``driver_pers_num``); among overlapping shifts
    the earliest start, then the smallest waybill number. ``facts`` come from
    ``drop_replays``, and ``with_replays`` are the facts before it."""
    return interval_lookup(
        facts, shifts,
        point_key="car_plate_num", interval_key="car_plate_num",
        point_time="ride_arrival_dt", start="work_start_dt", end="work_end_dt",
        tie_break=["waybill_num"], payload=["waybill_num", "driver_pers_num"], name="_shift", point_hour="arrival_hour",
        span_of=with_replays,
    )


def attach_drivers(facts: DataFrame, shifts: DataFrame, with_replays: DataFrame) -> DataFrame:
    """Each fact with the driver of the shift covering its arrival (NULL when none)."""
    found = covering_shift(facts, shifts, with_replays)
    return found.withColumn("driver_pers_num", F.col("_shift.driver_pers_num")).drop("_shift")


def numbered_facts(movement: DataFrame, rides: DataFrame, start: int = 0) -> DataFrame:
    return number_facts(fold_ride_events(ride_event_sequences_of(movement, rides)), start)


def fact_rides(movement: DataFrame, rides: DataFrame, shifts: DataFrame, columns: list[str] = FACT_RIDES_COLUMNS) -> DataFrame:
    """The ride fact from events, orders and shifts (full build).

    Numbering writes the rows, so fields that are not among ``columns`` are left out before it.
    """
    folded = fold_ride_events(ride_event_sequences_of(movement, rides))
    facts = number_facts(folded.select("ride", "movement_id", *[c for c in folded.columns if c in {*columns, *DUPLICATE_KEY}]))
    return attach_drivers(drop_replays(facts), shifts, facts).select(*columns)


def fact_rides_from(spark: SparkSession, source_dir: str, columns: list[str] = FACT_RIDES_COLUMNS) -> DataFrame:
    """The ride fact built from the event log, the orders and the landed waybills."""
    movement = read_source(spark, source_dir, "movement")
    rides = read_source(spark, source_dir, "rides")
    return fact_rides(movement, rides, fact_waybills_load(spark, source_dir), columns)


def rides_and_shifts(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """The ride fact and the shifts it was built from, parsing the waybills once.

    The shifts are checkpointed because both the fact and the caller read them.
    """
    shifts = materialize(fact_waybills_load(spark, source_dir))
    movement = read_source(spark, source_dir, "movement")
    rides = read_source(spark, source_dir, "rides")
    return fact_rides(movement, rides, shifts), shifts


def fact_rides_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ride facts folded from the whole event log, with drivers and without replays."""
    return fact_rides_from(spark, source_dir)


def client_rides(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ride facts with only the columns that payments are compared with."""
    return fact_rides_from(spark, source_dir, CLIENT_RIDE_COLUMNS)


def extend_fact_rides(store: TableStore, movement: DataFrame, rides: DataFrame, shifts: DataFrame) -> DataFrame:
    """Add rides completed since the last load, with the look-back margins of the
    load: orders placed after (latest arrival - 1 hour), drivers among shifts
    starting after (latest arrival - 1 day). Orders older than the margin that
    complete later are not picked up.

    Replays are removed before appending: new ids are all larger than existing
    ones, so a new fact is dropped when an existing fact (or a smaller new one)
    has its (arrival, end, plate), and existing facts never change. A replay
    shares its arrival time with the fact it repeats, so only existing facts
    arriving no sooner than the first new arrival are read.
    """
    existing = store.read("fact_rides")
    latest = high_watermark(existing, "ride_arrival_dt")
    last_id = high_watermark(existing, "ride_id") or 0
    rides = lookback_scan(rides, "dt", latest, ORDER_LOOKBACK)
    shifts = lookback_scan(shifts, "work_start_dt", latest, SHIFT_LOOKBACK)
    numbered = numbered_facts(rows_of_keys(movement, "ride", rides, "ride_id"), rides, last_id)
    new = drop_replays(numbered)
    first_arrival = numbered.agg(F.min("ride_arrival_dt")).first()[0]
    recent = existing if first_arrival is None else existing.where(F.col("ride_arrival_dt") >= wall_time(first_arrival))
    cond = [new[c].eqNullSafe(recent[c]) for c in DUPLICATE_KEY]
    fresh = new.join(recent.select(*DUPLICATE_KEY), cond, "left_anti")
    return store.append("fact_rides", attach_drivers(fresh, shifts, numbered).select(*FACT_RIDES_COLUMNS))


def fact_rides_in_two_steps(spark: SparkSession, source_dir: str, shifts: DataFrame, cut: dt.datetime) -> DataFrame:
    """Load ride facts from events before ``cut``, then add the rest with ``shifts``, those of all waybills."""
    movement = read_source(spark, source_dir, "movement")
    rides = read_source(spark, source_dir, "rides")
    files = read_source(spark, source_dir, "waybill_files")
    store = TableStore(spark)
    # Looking up shifts reads them several times, and parsing waybills costs more than reading shifts.
    early_shifts = materialize(parse_waybill_files(files.where(F.col("landed_at") < wall_time(cut))).fact())
    store.replace("fact_rides", fact_rides(movement.where(F.col("dt") < wall_time(cut)), rides, early_shifts))
    return extend_fact_rides(store, movement, rides, shifts)


def fact_rides_incremental(spark: SparkSession, source_dir: str, cut: dt.datetime = INCREMENTAL_CUT) -> DataFrame:
    """Load ride facts from events before ``cut``, then add the rest incrementally."""
    return fact_rides_in_two_steps(spark, source_dir, materialize(fact_waybills_load(spark, source_dir)), cut)


def ride_event_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every joined event with the next two events of its ride: the raw material of facts."""
    seq = ride_event_sequences_of(read_source(spark, source_dir, "movement"), read_source(spark, source_dir, "rides"))
    return seq.select(
        "ride", "movement_id", "car_plate_num", "first_event", "second_event", "third_event",
        "ride_arrival_dt", "ride_start_dt", "ride_end_dt", "issue_dt",
    )


def duplicate_ride_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replayed ride facts that deduplication removes, next to the fact kept for each."""
    movement = read_source(spark, source_dir, "movement")
    rides = read_source(spark, source_dir, "rides")
    return replayed_facts(numbered_facts(movement, rides))


def late_rides_after_cut(spark: SparkSession, source_dir: str, cut: dt.datetime = INCREMENTAL_CUT) -> DataFrame:
    """Facts a two-step load loses to its look-back margin, compared with a full load."""
    full, shifts = rides_and_shifts(spark, source_dir)
    two_step = fact_rides_in_two_steps(spark, source_dir, shifts, cut)
    cond = [full[c].eqNullSafe(two_step[c]) for c in DUPLICATE_KEY]
    return full.join(two_step, cond, "left_anti").select(
        "ride_arrival_dt", "ride_start_dt", "ride_end_dt", "car_plate_num", "client_phone_num", "driver_pers_num"
    )



def shift_ride_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each waybill shift carried: the ride facts whose driver came from it.

    One row per shift: rides (facts), cancellations, completed-ride revenue and
    distance, so payouts can be set against the shifts actually worked.
    """
    movement = read_source(spark, source_dir, "movement")
    rides = read_source(spark, source_dir, "rides")
    shifts = fact_waybills_load(spark, source_dir)
    numbered = numbered_facts(movement, rides)
    facts = covering_shift(drop_replays(numbered), shifts, numbered)
    completed = F.col("ride_start_dt").isNotNull() & F.col("ride_end_dt").isNotNull()
    per_shift = facts.where(F.col("_shift").isNotNull()).groupBy(F.col("_shift.waybill_num").alias("waybill_num")).agg(
        F.count(F.lit(1)).alias("rides_cnt"),
        F.count(F.when(F.col("ride_start_dt").isNull(), 1)).alias("cancelled_cnt"),
        F.sum(F.when(completed, F.col("price_amt"))).alias("revenue"),
        F.sum(F.when(completed, F.col("distance_val"))).alias("distance_sum"),
    )
    return shifts.join(per_shift, "waybill_num", "left").select(
        "waybill_num", "driver_pers_num", "car_plate_num", "work_start_dt", "work_end_dt",
        F.coalesce("rides_cnt", F.lit(0)).alias("rides_cnt"),
        F.coalesce("cancelled_cnt", F.lit(0)).alias("cancelled_cnt"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        F.coalesce("distance_sum", F.lit(0)).cast("decimal(19,2)").alias("distance_sum"),
    )
