"""Ride-level lookups and per-day / per-driver summaries over the facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwh.functions.time import hour_index, seconds_between, wall_time
from fleetwh.operators.keys import encode_keys
from fleetwh.operators.lineage import materialize
from fleetwh.operators.ordered import next_in_key
from fleetwh.operators.temporal import asof_join, winning_segments
from fleetwh.plans.dimensions import dim_cars_load, dim_clients_load, dim_drivers_load
from fleetwh.plans.facts import fact_payments_load, fact_rides_load, rides_and_shifts
from fleetwh.plans.reports import rep_drivers_overtime, rep_drivers_payments, rep_drivers_violations

MONTH_START = dt.datetime(2024, 1, 1)
MONTH_END = dt.datetime(2024, 2, 1)


def rides_without_driver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ride facts no shift covers, split by whether the car has any waybill at all."""
    facts, shifts = rides_and_shifts(spark, source_dir)
    # One row per plate with a waybill: bounded by the fleet, not by the data.
    plates = shifts.select("car_plate_num").distinct().withColumn("_has", F.lit(True))
    return (
        facts.where(F.col("driver_pers_num").isNull())
        .join(plates, "car_plate_num", "left")
        .select(
            "ride_id", "car_plate_num", "ride_arrival_dt",
            F.when(F.col("_has"), "outside_shifts").otherwise("no_waybill_for_car").alias("reason"),
        )
    )


def car_version_at_ride(spark: SparkSession, source_dir: str) -> DataFrame:
    """The car register version in force when each ride's car arrived.

    The latest version starting at or before the arrival; among versions
    starting together a retired one wins, then the smallest model and revision
    (NULL first).
    """
    facts = fact_rides_load(spark, source_dir).select("ride_id", "car_plate_num", "ride_arrival_dt")
    versions = dim_cars_load(spark, source_dir)
    found = asof_join(
        facts, versions, ["car_plate_num"], ["plate_num"], "ride_arrival_dt", "start_dt",
        ["start_dt", "model_name", "revision_dt", "deleted_flag"], "_v",
        mark_tie_order=[("deleted_flag", "asc_nulls_first"), ("model_name", "desc_nulls_last"), ("revision_dt", "desc_nulls_last")],
    )
    return found.select(
        "ride_id", "car_plate_num",
        F.col("_v.start_dt").alias("version_start_dt"),
        F.col("_v.model_name").alias("model_name"),
        F.col("_v.revision_dt").alias("revision_dt"),
        F.col("_v.deleted_flag").alias("deleted_flag"),
    )


def driver_version_at_ride(spark: SparkSession, source_dir: str) -> DataFrame:
    """The driver version (name, payout card) valid when each ride's car arrived."""
    facts = (
        fact_rides_load(spark, source_dir)
        .where(F.col("driver_pers_num").isNotNull())
        .select("ride_id", "driver_pers_num", "ride_arrival_dt")
    )
    versions = dim_drivers_load(spark, source_dir)
    found = asof_join(
        facts, versions, ["driver_pers_num"], ["personnel_num"], "ride_arrival_dt", "start_dt",
        ["start_dt", "end_dt", "last_name", "first_name", "middle_name", "card_num"], "_v",
        mark_tie_order=[("end_dt", "asc")],
    )
    valid = F.col("ride_arrival_dt") < F.col("_v.end_dt")

    def part(c):
        return F.when(valid, F.col(f"_v.{c}"))

    return found.select(
        "ride_id", "driver_pers_num",
        part("start_dt").alias("version_start_dt"),
        part("last_name").alias("last_name"),
        part("first_name").alias("first_name"),
        part("middle_name").alias("middle_name"),
        part("card_num").alias("card_num"),
    )


def fleet_days(facts: DataFrame, payments: DataFrame) -> DataFrame:
    completed = F.col("ride_start_dt").isNotNull() & F.col("ride_end_dt").isNotNull()
    rides = facts.groupBy(F.to_date("ride_arrival_dt").alias("day")).agg(
        F.count(F.lit(1)).alias("facts_cnt"),
        F.count(F.when(completed, 1)).alias("completed_cnt"),
        F.count(F.when(F.col("ride_start_dt").isNull(), 1)).alias("cancelled_cnt"),
        F.countDistinct("car_plate_num").alias("cars_cnt"),
        F.countDistinct("driver_pers_num").alias("drivers_cnt"),
        F.sum(F.when(completed, F.col("price_amt"))).alias("revenue"),
    )
    paid = payments.groupBy(F.to_date("transaction_dt").alias("day")).agg(
        F.sum("transaction_amt").alias("payments_amt")
    )
    zero = F.lit(0)
    return rides.join(paid, "day", "full").select(
        "day",
        *[F.coalesce(c, zero).cast("bigint").alias(c) for c in ("facts_cnt", "completed_cnt", "cancelled_cnt", "cars_cnt", "drivers_cnt")],
        F.coalesce("revenue", zero).cast("decimal(22,2)").alias("revenue"),
        F.coalesce("payments_amt", zero).cast("decimal(22,2)").alias("payments_amt"),
    )


def daily_fleet_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: facts, completions, cancellations, active cars and drivers, revenue, payments."""
    return fleet_days(fact_rides_load(spark, source_dir), fact_payments_load(spark, source_dir))


def _per_driver(df: DataFrame, key: str, *aggs) -> DataFrame:
    encoded, ks = encode_keys(df, [key])
    return encoded.groupBy(*ks).agg(*aggs)


def driver_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """January totals per driver, joining rides with the payout, speeding and overtime reports."""
    facts, shifts = rides_and_shifts(spark, source_dir)
    facts = materialize(facts)  # five branches read them
    drivers = dim_drivers_load(spark, source_dir)

    def in_month(c):
        return (F.col(c) >= wall_time(MONTH_START)) & (F.col(c) < wall_time(MONTH_END))

    keys = facts.where(in_month("ride_arrival_dt")).select(F.col("driver_pers_num").alias("personnel_num")).unionByName(
        shifts.where(in_month("work_start_dt")).select(F.col("driver_pers_num").alias("personnel_num"))
    )
    base, ks = encode_keys(keys, ["personnel_num"])
    base = base.groupBy(*ks).agg(F.first("personnel_num").alias("personnel_num"))
    rides = _per_driver(
        facts.where(in_month("ride_start_dt")), "driver_pers_num",
        F.count(F.lit(1)).alias("rides_cnt"), F.sum("distance_val").alias("distance_sum"),
        F.sum("price_amt").alias("price_sum"),
    )
    cancelled = _per_driver(
        facts.where(F.col("ride_start_dt").isNull() & in_month("ride_arrival_dt")), "driver_pers_num",
        F.count(F.lit(1)).alias("cancelled_cnt"),
    )
    payout = _per_driver(
        rep_drivers_payments(facts, drivers, MONTH_END.date()), "personnel_num", F.sum("amount").alias("payout_sum")
    )
    speeding = _per_driver(rep_drivers_violations(facts), "personnel_num", F.count(F.lit(1)).alias("violations_cnt"))
    overtime = _per_driver(
        rep_drivers_overtime(shifts, dt.date(2024, 2, 2)).where(in_month("start_dt")), "personnel_num",
        F.count(F.lit(1)).alias("overtime_cnt"),
    )
    out = base
    for part in (rides, cancelled, payout, speeding, overtime):
        out = out.join(part, ks, "left")
    zero = F.lit(0)
    return out.select(
        "personnel_num",
        F.coalesce("rides_cnt", zero).cast("bigint").alias("rides_cnt"),
        F.coalesce("cancelled_cnt", zero).cast("bigint").alias("cancelled_cnt"),
        F.coalesce("distance_sum", zero).cast("decimal(19,2)").alias("distance_sum"),
        F.coalesce("price_sum", zero).cast("decimal(22,2)").alias("price_sum"),
        F.coalesce("payout_sum", zero).cast("decimal(22,2)").alias("payout_sum"),
        F.coalesce("violations_cnt", zero).cast("bigint").alias("violations_cnt"),
        F.coalesce("overtime_cnt", zero).cast("bigint").alias("overtime_cnt"),
    )


def car_days(facts: DataFrame, shifts: DataFrame) -> DataFrame:
    """Per car and day: facts, seconds from arrival to end, and seconds under shifts.

    Days are listed up to the one after the last shift's start, so a shift with a mistyped, far-off end stays small.
    """
    busy = facts.groupBy("car_plate_num", F.to_date("ride_arrival_dt").alias("day")).agg(
        F.count(F.lit(1)).alias("facts_cnt"),
        F.sum(seconds_between("ride_arrival_dt", "ride_end_dt")).alias("busy_seconds"),
    )
    # Overlapping shifts cover their common time once; what is left is cut at midnights.
    own = winning_segments(shifts, "car_plate_num", "work_start_dt", "work_end_dt", ["waybill_num"]).withColumn(
        "work_start_dt",
        # A segment that another shift cut off starts one microsecond after that shift's end.
        F.when(F.col("_seg_start") > F.col("work_start_dt"), F.timestamp_add("MICROSECOND", F.lit(-1), F.col("_seg_start")))
        .otherwise(F.col("work_start_dt")),
    )
    last_start = shifts.where("work_end_dt >= work_start_dt").agg(F.max(F.to_date("work_start_dt"))).first()[0]
    last_day = F.date_add(F.lit(last_start).cast("date"), 1)
    days = own.where(F.to_date("work_start_dt") <= last_day).select(
        "car_plate_num", "work_start_dt", "work_end_dt",
        F.explode(F.sequence(F.to_date("work_start_dt"), F.least(F.to_date("work_end_dt"), last_day))).alias("day"),
    )
    day_start = F.col("day").cast("timestamp_ntz")
    covered = days.select(
        "car_plate_num", "day",
        seconds_between(
            F.greatest("work_start_dt", day_start), F.least("work_end_dt", F.timestamp_add("DAY", F.lit(1), day_start))
        ).alias("_s"),
    ).groupBy("car_plate_num", "day").agg(F.sum("_s").alias("shift_seconds"))
    both = busy.join(covered, ["car_plate_num", "day"], "full")
    zero = F.lit(0)
    return both.select(
        "car_plate_num", "day",
        F.coalesce("facts_cnt", zero).cast("bigint").alias("facts_cnt"),
        F.coalesce("busy_seconds", zero).cast("bigint").alias("busy_seconds"),
        F.coalesce("shift_seconds", zero).cast("bigint").alias("shift_seconds"),
        F.when(
            F.col("shift_seconds") > 0,
            F.round(
                F.coalesce("busy_seconds", zero).cast("decimal(20,0)") / F.col("shift_seconds").cast("decimal(20,0)"), 4
            ),
        ).cast("decimal(12,4)").alias("utilization"),
    )


def car_daily_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """How busy each car is per day: time from arrival to ride end or cancellation
    (attributed to the arrival day) against the time its shifts cover that day;
    ``utilization`` is their exact ratio rounded half up to 4 places."""
    return car_days(*rides_and_shifts(spark, source_dir))


def card_switches(clients: DataFrame) -> DataFrame:
    """Per phone: versions, distinct cards, and how often the card changes from one
    order to the next. NULL, a cash order, is no card, but a change from or to it is a switch."""
    nxt = next_in_key(
        clients, ["phone_num"], [F.col("start_dt"), F.col("card_num").asc_nulls_first()],
        hour_index(F.col("start_dt")), {"_next_card": "card_num", "_next_start": "start_dt"},
    )
    changed = F.col("_next_start").isNotNull() & ~F.col("card_num").eqNullSafe(F.col("_next_card"))
    return nxt.groupBy("phone_num").agg(
        F.count(F.lit(1)).alias("versions_cnt"),
        F.countDistinct("card_num").alias("cards_cnt"),
        F.count(F.when(changed, 1)).alias("switches_cnt"),
        F.min("start_dt").alias("first_dt"),
        F.max("start_dt").alias("last_dt"),
    )


def client_card_switches(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each client phone changes payment card across its orders."""
    return card_switches(dim_clients_load(spark, source_dir))
