"""Driver payouts as they were known when each day was paid.

Every day is paid at the midnight that ends it, from what had happened and had
landed by then. A ride still under way is missing from that payout, and a
waybill that lands later moves its rides to another driver. So ride facts get a
second time axis here: ``known_from`` and ``known_to`` say from which midnight
on, and until which, a fact was known in this form. A row is written only where
a midnight changes something, so no day is ever built again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwh.functions.money import driver_payout
from fleetwh.operators.lineage import materialize
from fleetwh.operators.temporal import interval_lookup
from fleetwh.plans.dimensions import dim_drivers_load
from fleetwh.plans.facts import DUPLICATE_KEY, distinct_events, event_sequences, fold_ride_events, waybill_batch
from fleetwh.plans.reports import DEFAULT_AS_OF
from fleetwh.sources.tables import read_source

KNOWN = ("known_from", "known_to")
# What tells facts apart, finds their drivers and counts for payouts.
PAYOUT_COLUMNS = ["ride", "movement_id", *DUPLICATE_KEY, "ride_start_dt", "price_amt", "distance_val"]


def next_midnight(at: Column | str) -> Column:
    """The first midnight, as a date, by which something that happened at ``at`` was known."""
    return F.date_add(F.to_date(at), 1)


def _known_at(midnight: Column) -> Column:
    return (F.col("known_from") <= midnight) & (F.col("known_to").isNull() | (midnight < F.col("known_to")))


def _split_at(df: DataFrame, dates: Column) -> DataFrame:
    """Cut each row's ``known_from``-``known_to`` at those of ``dates`` that lie inside."""
    inside = F.filter(dates, lambda d: (d > F.col("known_from")) & (F.col("known_to").isNull() | (d < F.col("known_to"))))
    cuts = F.array_sort(F.array_union(F.array("known_from"), inside))
    columns = [c for c in df.columns if c not in KNOWN]
    return df.withColumn("_cuts", cuts).select("*", F.posexplode("_cuts").alias("_i", "_from")).select(
        *columns, F.col("_from").alias("known_from"), F.coalesce(F.get("_cuts", F.col("_i") + 1), "known_to").alias("known_to")
    )


def _states_of_rides(movement: DataFrame) -> DataFrame:
    """Every event in each state of its ride that it belongs to; a ride within one day has one state."""
    events = distinct_events(movement).withColumn("known_from", next_midnight("dt"))
    dates = F.collect_set("known_from").over(Window.partitionBy("ride"))
    return _split_at(events.withColumn("known_to", F.lit(None).cast("date")).withColumn("_dates", dates), F.col("_dates")).drop("_dates")


def _without_replays(facts: DataFrame) -> DataFrame:
    """At any time, only the first of the facts then known that repeat each other."""
    same = Window.partitionBy(*DUPLICATE_KEY)
    dates = F.array_union(F.collect_set("known_from").over(same), F.collect_set("known_to").over(same))
    split = _split_at(facts.withColumn("_dates", dates), F.col("_dates")).drop("_dates")
    first = Window.partitionBy(*DUPLICATE_KEY, "known_from").orderBy("ride", "movement_id")
    return split.withColumn("_copy", F.row_number().over(first)).where("_copy = 1").drop("_copy")


def facts_as_known(movement: DataFrame, rides: DataFrame, shifts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Ride facts with their drivers, and from which midnight until which they were known so.

    ``shifts`` has ``landed_at`` besides the columns of the waybill fact. The rows
    without ``known_to`` are the facts as they are known now. Only ``columns`` of the
    facts are kept, if given; they include those of ``DUPLICATE_KEY``, ``ride`` and ``movement_id``.
    """
    folded = fold_ride_events(event_sequences(_states_of_rides(movement), rides, KNOWN), KNOWN)
    folded = folded.select(*KNOWN, *columns) if columns else folded
    facts = materialize(_without_replays(folded).withColumn("_day", F.to_date("ride_arrival_dt")))
    first_day, last_day = facts.agg(F.min("_day"), F.max("_day")).first()
    landed = shifts.select(
        "waybill_num", "driver_pers_num", "car_plate_num", "work_start_dt", "work_end_dt", next_midnight("landed_at").alias("_landed"),
        F.greatest(F.to_date("work_start_dt"), F.lit(first_day)).alias("_from_day"),
        F.least(F.to_date("work_end_dt"), F.lit(last_day)).alias("_to_day"),
    )
    car_day = ["car_plate_num", "_day"]
    covering = landed.where("_from_day <= _to_day").withColumn("_day", F.explode(F.sequence("_from_day", "_to_day")))
    landings = covering.groupBy(*car_day).agg(F.collect_set("_landed").alias("_landings"))
    # A ride's driver can only change when a waybill of its car and day lands.
    dates = F.coalesce("_landings", F.array().cast("array<date>"))
    judged = _split_at(facts.join(landings, car_day, "left").withColumn("_landings", dates), F.col("_landings"))
    state = F.concat_ws(" ", "known_from", "car_plate_num").alias("_state")
    judged = materialize(judged.drop("_landings").select("*", state))
    states = judged.select(*car_day, "known_from", "_state").distinct()
    known_shifts = covering.join(states, car_day).where("_landed <= known_from").select(
        "_state", "waybill_num", "driver_pers_num", "work_start_dt", "work_end_dt"
    ).distinct()
    found = interval_lookup(
        judged, known_shifts, point_key="_state", interval_key="_state",
        point_time="ride_arrival_dt", start="work_start_dt", end="work_end_dt",
        tie_break=["waybill_num"], payload=["waybill_num", "driver_pers_num"], name="_shift",
    )
    return found.withColumn("driver_pers_num", F.col("_shift.driver_pers_num")).drop("_shift", "_state", "_day")


def payout_corrections(known: DataFrame, as_of: dt.date) -> DataFrame:
    """Drivers and days before ``as_of`` whose payout has changed since the midnight that ended the day."""
    days = known.where("ride_start_dt is not null").withColumn("report_dt", F.to_date("ride_start_dt")).where(
        F.col("report_dt") < F.lit(as_of)
    )

    def amount(when: Column) -> Column:
        payout = driver_payout(F.sum(F.when(when, F.col("price_amt"))), F.sum(F.when(when, F.col("distance_val"))))
        return F.coalesce(payout, F.lit(0)).cast("decimal(12,2)")

    amounts = days.groupBy(F.col("driver_pers_num").alias("personnel_num"), "report_dt").agg(
        amount(_known_at(next_midnight("report_dt"))).alias("paid_amt"), amount(F.col("known_to").isNull()).alias("due_amt")
    )
    correction = (F.col("due_amt") - F.col("paid_amt")).cast("decimal(13,2)").alias("correction_amt")
    return amounts.where("paid_amt != due_amt").select("*", correction)


def dues_by_midnight(known: DataFrame) -> DataFrame:
    """``personnel_num, midnight, due_change``: how much more a driver was due in all than the midnight before.

    A day's amount is rounded as a whole, so its sums are followed from midnight
    to midnight before they become money.
    """
    started = known.where("ride_start_dt is not null and driver_pers_num is not null")
    sums = {"price": "price_amt", "distance": "distance_val"}
    parts = []
    for date, sign in (("known_from", 1), ("known_to", -1)):
        values = [(F.col(c) * sign).alias(name) for name, c in sums.items()]
        present = [F.when(F.col(c).isNotNull(), sign).otherwise(0).alias(f"{name}_n") for name, c in sums.items()]
        parts.append(started.where(F.col(date).isNotNull()).select(
            F.col("driver_pers_num").alias("personnel_num"), F.to_date("ride_start_dt").alias("day"), F.col(date).alias("midnight"),
            *values, *present,
        ))
    fields = [*sums, *(f"{name}_n" for name in sums)]
    changes = parts[0].union(parts[1]).groupBy("personnel_num", "day", "midnight").agg(*(F.sum(c).alias(c) for c in fields))
    so_far = Window.partitionBy("personnel_num", "day").orderBy("midnight")
    totals = changes.select("personnel_num", "day", "midnight", *(F.sum(c).over(so_far).alias(c) for c in fields))
    counts = F.when((F.col("price_n") > 0) & (F.col("distance_n") > 0), driver_payout("price", "distance"))
    amounts = totals.withColumn("amount", F.coalesce(counts, F.lit(0)))
    change = F.col("amount") - F.lag("amount", 1, 0).over(so_far)
    return amounts.withColumn("due_change", change).groupBy("personnel_num", "midnight").agg(
        F.sum("due_change").cast("decimal(22,2)").alias("due_change")
    )


def card_transfers(dues: DataFrame, drivers: DataFrame, as_of: dt.date) -> DataFrame:
    """What is transferred to drivers' cards each midnight up to ``as_of``: what is due by then less all earlier transfers.

    Nothing is transferred while a driver has no card or has been overpaid; it
    carries over. After a transfer the transfers add up to what was due, so their
    sum is the most that was due at any midnight with a card.
    """
    last = F.lit(as_of)
    changes = dues.where(F.col("midnight") <= last)
    # One row per driver and midnight: a card can appear on a day on which nothing else changes.
    nights = changes.groupBy("personnel_num").agg(F.min("midnight").alias("first")).select(
        "personnel_num", F.explode(F.sequence("first", last)).alias("midnight")
    )
    by_night = Window.partitionBy("personnel_num").orderBy("midnight")
    due = F.sum(F.coalesce("due_change", F.lit(0))).over(by_night).alias("due")
    owed = nights.join(changes, ["personnel_num", "midnight"], "left").select("personnel_num", "midnight", due)
    cards = drivers.where("card_num is not null").select("personnel_num", "card_num", "start_dt", "end_dt")
    at = F.col("midnight").cast("timestamp_ntz")
    payable = owed.join(cards, "personnel_num").where((F.col("start_dt") <= at) & (at < F.col("end_dt")))
    before = F.max("due").over(by_night.rowsBetween(Window.unboundedPreceding, -1))
    paid = F.greatest(F.coalesce(before, F.lit(0)), F.lit(0))
    return payable.withColumn("transfer_amt", (F.col("due") - paid).cast("decimal(22,2)")).where("transfer_amt > 0").select(
        F.col("midnight").alias("transfer_date"), "personnel_num", "card_num", "transfer_amt"
    )


# --- jobs over a source folder ----------------------------------------------

def known_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """What payouts need of the ride facts of a source folder, with the midnights between which they were known so."""
    # Shifts are read several times, and parsing waybills costs more than reading them.
    shifts = materialize(waybill_batch(spark, source_dir).shifts)
    return facts_as_known(
        read_source(spark, source_dir, "movement"), read_source(spark, source_dir, "rides"), shifts, PAYOUT_COLUMNS
    )


def driver_payout_corrections(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """What drivers are still owed or were overpaid because rides or waybills became known late."""
    return payout_corrections(known_facts(spark, source_dir), as_of)


def driver_card_transfers(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The nightly transfers to drivers' cards, late rides and earlier overpayments included."""
    return card_transfers(dues_by_midnight(known_facts(spark, source_dir)), dim_drivers_load(spark, source_dir), as_of)
