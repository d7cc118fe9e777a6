"""Structured Streaming loads built on the batch rules.

Each job takes a streaming DataFrame in the shape of a raw table (from
``table_stream`` or ``landed_file_stream``), runs the batch parser or fold
on every micro-batch through ``foreachBatch`` and keeps its state in
:class:`EpochTables` under ``root``; progress is kept in ``checkpoint``.
Run with ``available_now=True`` to consume what has landed and stop, or
without it to keep running.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetwh.functions.time import half_hour_slot, wall_time
from fleetwh.operators.history import close_versions, flag_closed
from fleetwh.operators.lineage import materialize
from fleetwh.operators.numbering import number_rows
from fleetwh.plans.dimensions import DIM_CLIENTS_COLUMNS, CLIENT_TIES, client_versions, version_order
from fleetwh.plans.facts import (
    DUPLICATE_KEY, FACT_PAYMENTS_COLUMNS, FACT_RIDES_COLUMNS, PAYMENT_ORDER, attach_drivers, distinct_events, drop_replays,
    fold_ride_events, ride_event_sequences_of,
)
from fleetwh.plans.reports import add_offence_counts, count_earlier_offences, speeding_rides
from fleetwh.sources.payments import FILE_KEY, first_copy_lines, parse_payment_lines
from fleetwh.sources.tables import SOURCE_SCHEMAS
from fleetwh.sources.waybills import parse_waybill_files
from fleetwh.streaming.epochs import EpochAttempt, EpochTables, state_parts

_S, _TS, _L = T.StringType(), T.TimestampNTZType(), T.LongType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


WAYBILL_FACT_SCHEMA = _schema(
    ("waybill_num", _S), ("issue_dt", _TS), ("car_plate_num", _S), ("work_start_dt", _TS), ("work_end_dt", _TS),
    ("driver_pers_num", _S),
)
WAYBILL_QUARANTINE_SCHEMA = _schema(("file_name", _S), ("landed_at", _TS), ("reason", _S))
FILE_NAME_SCHEMA = _schema(("file_name", _S))
PAYMENT_FACT_SCHEMA = _schema(
    ("transaction_id", _L), ("transaction_dt", _TS), ("card_num", _S), ("transaction_amt", T.DecimalType(12, 2)),
    ("source_file", _S),
)
PAYMENT_QUARANTINE_SCHEMA = _schema(
    ("folder", _S), ("file_name", _S), ("line_no", T.IntegerType()), ("line", _S), ("reason", _S)
)
PAYMENT_LINE_SCHEMA = _schema(("folder", _S), ("file_name", _S), ("landed_at", _TS), ("line_no", T.IntegerType()))
SLOT_TOTALS_SCHEMA = _schema(("slot_dt", _TS), ("payments_cnt", _L), ("amount_sum", T.DecimalType(22, 2)))
RIDE_FACT_SCHEMA = _schema(
    ("ride_id", _L), ("point_from_txt", _S), ("point_to_txt", _S), ("distance_val", T.DecimalType(9, 2)),
    ("price_amt", T.DecimalType(12, 2)), ("client_phone_num", _S), ("driver_pers_num", _S), ("car_plate_num", _S),
    ("ride_arrival_dt", _TS), ("ride_start_dt", _TS), ("ride_end_dt", _TS),
)
CLOCK_SCHEMA = _schema(("max_dt", _TS), ("max_id", _L))
LAST_ID_SCHEMA = _schema(("max_id", _L))
OFFENCE_SCHEMA = _schema(("personnel_num", _S), ("offences", _L))
VIOLATION_SCHEMA = _schema(("personnel_num", _S), ("ride", _L), ("speed", T.DecimalType(12, 2)), ("violations_cnt", _L))
CLIENT_SCHEMA = _schema(("start_dt", _TS), ("phone_num", _S), ("card_num", _S), ("deleted_flag", _S), ("end_dt", _TS))

# An event can reach the log up to this long after later events of its ride.
EVENT_LATENESS = dt.timedelta(hours=48)
CLOSING_EVENTS = ["END", "CANCEL"]
MOVEMENT = SOURCE_SCHEMAS["movement"]


# --- sources ------------------------------------------------------------------

def table_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files of raw table ``table`` landing in ``path``, oldest first."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def landed_file_stream(spark: SparkSession, path: str, glob: str = "*", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream whole landed files as ``file_name, folder, landed_at, body``."""
    reader = spark.readStream.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.text(path, wholetext=True)
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)/[^/]+$", 1).alias("folder"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("value").alias("body"),
    )


def _start(source: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = source.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --- waybills -------------------------------------------------------------------

def start_waybill_ingest(source: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Load each waybill file name once; names seen in earlier batches (loaded or
    quarantined) are skipped, and within a batch the earliest copy wins."""

    def handle(batch: DataFrame, number: int) -> None:
        tables = EpochTables(batch.sparkSession, root)
        epoch = tables.next_epoch(checkpoint, number)
        if epoch is None:
            return
        seen = tables.read("waybill_files_seen", FILE_NAME_SCHEMA, before=epoch)
        parsed = parse_waybill_files(batch.join(seen, "file_name", "left_anti"))
        attempt = tables.begin(epoch, checkpoint, number)
        attempt.write("fact_waybills", parsed.fact())
        attempt.write("waybill_quarantine", parsed.quarantine)
        attempt.write("waybill_files_seen", batch.select("file_name").distinct())
        attempt.commit()

    return _start(source, handle, checkpoint, available_now)


def waybill_stream_fact(spark: SparkSession, root: str) -> DataFrame:
    return EpochTables(spark, root).read("fact_waybills", WAYBILL_FACT_SCHEMA)


def waybill_stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return EpochTables(spark, root).read("waybill_quarantine", WAYBILL_QUARANTINE_SCHEMA)


# --- payments ---------------------------------------------------------------------

def _merge_slot_totals(previous: DataFrame, payments: DataFrame) -> DataFrame:
    batch = payments.groupBy(half_hour_slot("transaction_dt").alias("slot_dt")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("transaction_amt").alias("_s")
    )
    merged = previous.join(batch, "slot_dt", "full")
    return merged.select(
        "slot_dt",
        (F.coalesce("payments_cnt", F.lit(0)) + F.coalesce("_n", F.lit(0))).cast("bigint").alias("payments_cnt"),
        (F.coalesce("amount_sum", F.lit(0)) + F.coalesce("_s", F.lit(0))).cast("decimal(22,2)").alias("amount_sum"),
    )


def unseen_lines(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Lines of each file's first copy that are not among those ``seen`` in earlier batches."""
    copies = seen.groupBy(*FILE_KEY).agg(F.min("landed_at").alias("_first"))
    own_copy = batch.join(copies, FILE_KEY, "left").where("_first is null or _first = landed_at").drop("_first")
    # Lines seen are few bytes on disk but many rows, so they are merged, not broadcast.
    return first_copy_lines(own_copy).join(seen.hint("merge"), [*FILE_KEY, "landed_at", "line_no"], "left_anti")


def start_payment_ingest(source: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Load each payment file (folder, file_name) once, from the copy seen first.

    A file's lines may arrive over several batches: only later copies and lines
    met before are skipped.
    Transaction ids of a batch continue after every earlier batch; running
    per-slot totals are kept as one snapshot per batch.
    """

    def handle(batch: DataFrame, number: int) -> None:
        tables = EpochTables(batch.sparkSession, root)
        epoch = tables.next_epoch(checkpoint, number)
        if epoch is None:
            return
        seen = tables.read("payment_lines_seen", PAYMENT_LINE_SCHEMA, before=epoch)
        lines = unseen_lines(batch, seen)
        parsed = parse_payment_lines(lines, dedupe=False)
        last_id = tables.state("last_id", LAST_ID_SCHEMA).agg(F.max("max_id")).first()[0] or 0
        order = [F.col(c).asc_nulls_first() for c in PAYMENT_ORDER]
        fact = number_rows(parsed.payments, order, "transaction_id", last_id).select(*FACT_PAYMENTS_COLUMNS)
        new_last = fact.agg(F.coalesce(F.max("transaction_id"), F.lit(last_id)).alias("max_id"))
        totals = _merge_slot_totals(tables.state("slot_totals", SLOT_TOTALS_SCHEMA), fact)
        attempt = tables.begin(epoch, checkpoint, number)
        attempt.write("fact_payments", fact)
        attempt.write("payment_quarantine", parsed.quarantine)
        attempt.write_state("slot_totals", totals)
        attempt.write_state("last_id", new_last)
        attempt.write("payment_lines_seen", lines.select(*PAYMENT_LINE_SCHEMA.fieldNames()))
        attempt.commit()

    return _start(source, handle, checkpoint, available_now)


def payment_stream_fact(spark: SparkSession, root: str) -> DataFrame:
    return EpochTables(spark, root).read("fact_payments", PAYMENT_FACT_SCHEMA)


def payment_stream_slot_totals(spark: SparkSession, root: str) -> DataFrame:
    return EpochTables(spark, root).state("slot_totals", SLOT_TOTALS_SCHEMA)


# --- ride events ------------------------------------------------------------------

def _fold_final(tables: EpochTables, epoch: int, events: DataFrame, rides: DataFrame, shifts: DataFrame, last_id: int) -> DataFrame:
    """Facts of the rides in ``events``, with drivers, ids after ``last_id``,
    and without replays of facts already emitted.

    A replay shares its arrival time with the fact it repeats, so only earlier
    facts arriving no sooner than this batch's first event are compared; the
    bound reaches the Parquet scan.
    """
    folded = fold_ride_events(ride_event_sequences_of(events, rides))
    first_arrival = events.agg(F.min("dt")).first()[0]
    earlier = tables.read("fact_rides", RIDE_FACT_SCHEMA, before=epoch)
    if first_arrival is not None:
        earlier = earlier.where(F.col("ride_arrival_dt") >= wall_time(first_arrival))
    cond = [folded[c].eqNullSafe(earlier[c]) for c in DUPLICATE_KEY]
    fresh = folded.join(earlier.select(*DUPLICATE_KEY), cond, "left_anti")
    numbered = number_rows(fresh, [F.col("ride"), F.col("movement_id")], "ride_id", last_id)
    return attach_drivers(drop_replays(numbered), shifts, numbered).select(*FACT_RIDES_COLUMNS)


def start_ride_event_fold(
    source: DataFrame, rides: DataFrame, shifts: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Fold streamed car status events into ride facts.

    A ride is final once it has ended or was cancelled and the latest event time
    seen exceeds its last event by ``EVENT_LATENESS``; until then an event may
    still be missing. Rides that are over wait in one small state table. Rides still under way,
    however long, wait in another, cut by ride, of which a batch touches only the parts of its own rides.
    ``flush_ride_events`` folds what still waits once the log is known to be complete.
    """

    def handle(batch: DataFrame, number: int) -> None:
        tables = EpochTables(batch.sparkSession, root)
        epoch = tables.next_epoch(checkpoint, number)
        if epoch is None:
            return
        parts = state_parts(batch, "ride")
        previous = tables.state("clock", CLOCK_SCHEMA).first()
        seen = batch.agg(F.max("dt")).first()[0]
        high = max((t for t in (seen, previous and previous["max_dt"]) if t is not None), default=None)
        last_id = (previous["max_id"] if previous else None) or 0
        of_ride = Window.partitionBy("ride")
        over = F.max(F.col("event").isin(CLOSING_EVENTS)).over(of_ride)
        waits = F.lit(True) if high is None else F.max("dt").over(of_ride) >= wall_time(high - EVENT_LATENESS)
        state = F.when(~over, "open").when(waits, "over").otherwise("final")
        waiting = tables.state("open_rides", MOVEMENT, parts).unionByName(tables.state("rides_over", MOVEMENT))
        events = materialize(distinct_events(waiting.unionByName(batch)).withColumn("_state", state))
        of = lambda name: events.where(F.col("_state") == name).drop("_state")
        attempt = tables.begin(epoch, checkpoint, number)
        attempt.write("fact_rides", _fold_final(tables, epoch, of("final"), rides, shifts, last_id))
        attempt.write_state("open_rides", of("open"), "ride", parts)
        attempt.write_state("rides_over", of("over"))
        _commit_rides(attempt, high, last_id)

    return _start(source, handle, checkpoint, available_now)


def _commit_rides(attempt: EpochAttempt, high: dt.datetime | None, last_id: int) -> None:
    new_last = attempt.written("fact_rides", RIDE_FACT_SCHEMA).agg(F.max("ride_id")).first()[0]
    clock = attempt.tables.spark.createDataFrame([(high, max(last_id, new_last or 0))], CLOCK_SCHEMA)
    attempt.write_state("clock", clock)
    attempt.commit()


def flush_ride_events(spark: SparkSession, root: str, rides: DataFrame, shifts: DataFrame) -> None:
    """Fold every waiting ride once no further event can arrive."""
    tables = EpochTables(spark, root)
    # Every flush is a batch of its own, numbered by the epoch it becomes.
    epoch = tables.next_epoch("flush", -1)
    waiting = tables.state("open_rides", MOVEMENT).unionByName(tables.state("rides_over", MOVEMENT))
    high, last_id = tables.state("clock", CLOCK_SCHEMA).first() or (None, None)
    attempt = tables.begin(epoch, "flush", epoch)
    attempt.write("fact_rides", _fold_final(tables, epoch, waiting, rides, shifts, last_id or 0))
    nothing = spark.createDataFrame([], MOVEMENT)
    attempt.write_state("open_rides", nothing, "ride")
    attempt.write_state("rides_over", nothing)
    _commit_rides(attempt, high, last_id or 0)


def ride_stream_fact(spark: SparkSession, root: str) -> DataFrame:
    return EpochTables(spark, root).read("fact_rides", RIDE_FACT_SCHEMA)


# --- violations -------------------------------------------------------------------

def start_violation_report(source: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append speeding rides of each batch of ride facts (streamed in ride id
    order), continuing each driver's count of earlier offences."""

    def handle(batch: DataFrame, number: int) -> None:
        tables = EpochTables(batch.sparkSession, root)
        epoch = tables.next_epoch(checkpoint, number)
        if epoch is None:
            return
        prior = tables.state("offence_counts", OFFENCE_SCHEMA)
        rows = count_earlier_offences(speeding_rides(batch), prior)
        attempt = tables.begin(epoch, checkpoint, number)
        attempt.write("rep_drivers_violations", rows)
        written = attempt.written("rep_drivers_violations", VIOLATION_SCHEMA)
        attempt.write_state("offence_counts", add_offence_counts(prior, written))
        attempt.commit()

    return _start(source, handle, checkpoint, available_now)


def violation_stream_report(spark: SparkSession, root: str) -> DataFrame:
    return EpochTables(spark, root).read("rep_drivers_violations", VIOLATION_SCHEMA)


# --- client versions ----------------------------------------------------------------

def start_client_versions(source: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the phone-to-card history current as orders stream in (in time order).

    Closed versions are appended per batch. The open version of every phone is
    state, cut by phone: a batch rewrites only the parts its own phones fall into.
    """

    def handle(batch: DataFrame, number: int) -> None:
        tables = EpochTables(batch.sparkSession, root)
        epoch = tables.next_epoch(checkpoint, number)
        if epoch is None:
            return
        new = client_versions(batch)
        phones = new.select("phone_num").distinct()
        parts = state_parts(phones, "phone_num")
        open_rows = tables.state("open_versions", CLIENT_SCHEMA, parts)
        untouched = open_rows.join(phones, "phone_num", "left_anti")
        touched = open_rows.join(phones, "phone_num", "left_semi").drop("deleted_flag", "end_dt")
        versions = touched.unionByName(new)
        closed = flag_closed(close_versions(versions, "phone_num", version_order(CLIENT_TIES), bucketed=True))
        closed = materialize(closed.select(*DIM_CLIENTS_COLUMNS))
        attempt = tables.begin(epoch, checkpoint, number)
        attempt.write("closed_versions", closed.where(F.col("deleted_flag") == "Y"))
        still_open = untouched.select(*DIM_CLIENTS_COLUMNS).unionByName(closed.where(F.col("deleted_flag") == "N"))
        attempt.write_state("open_versions", still_open, "phone_num", parts)
        attempt.commit()

    return _start(source, handle, checkpoint, available_now)


def client_stream_versions(spark: SparkSession, root: str) -> DataFrame:
    tables = EpochTables(spark, root)
    return tables.read("closed_versions", CLIENT_SCHEMA).unionByName(tables.state("open_versions", CLIENT_SCHEMA))
