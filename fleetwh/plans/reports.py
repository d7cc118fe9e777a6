"""Driver reports: speeding violations, daily payouts and overtime.

Each report has a full build and an incremental run that only appends: rides
with ids above the report's last ride, days after its last day, shifts after
its last shift.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwh.functions.money import CURRENT_TERMS, DriverTerms, average_speed, driver_payout, over_speed_limit
from fleetwh.functions.time import day_index, format_hh_mm, micros_between, seconds_between, wall_time, worked_in_24h
from fleetwh.operators.incremental import high_watermark
from fleetwh.operators.keys import encode_keys
from fleetwh.operators.lineage import materialize
from fleetwh.operators.ordered import next_in_key, ordinal_in_key
from fleetwh.operators.store import TableStore
from fleetwh.plans.dimensions import dim_drivers_load
from fleetwh.plans.facts import fact_rides_load, fact_waybills_load, rides_and_shifts

VIOLATIONS_COLUMNS = ["personnel_num", "ride", "speed", "violations_cnt"]
PAYMENTS_COLUMNS = ["personnel_num", "last_name", "first_name", "middle_name", "card_num", "amount", "report_dt"]
OVERTIME_COLUMNS = ["personnel_num", "start_dt", "work_time"]

DEFAULT_AS_OF = dt.date(2024, 1, 30)
INCREMENTAL_AS_OF = dt.date(2024, 1, 15)
# Terms under discussion: a higher commission and fuel price, a stricter speed limit, longer hours.
PROPOSED_TERMS = DriverTerms(
    commission_rate=Decimal("0.25"), fuel_price=Decimal("52.00"), speed_limit_kmh=60, overtime_limit_hours=10
)
# Ride ids per bucket when counting a driver's earlier offences; rides without a
# driver form one large group, so it is counted in id ranges.
RIDE_BUCKET = 1 << 16


# --- speed ------------------------------------------------------------------

def ride_durations(facts: DataFrame) -> DataFrame:
    started = facts.where(F.col("ride_start_dt").isNotNull())
    return started.withColumn("_micros", micros_between("ride_start_dt", "ride_end_dt"))


def speeding_rides(facts: DataFrame, terms: DriverTerms = CURRENT_TERMS) -> DataFrame:
    """Started rides averaging over the limit: ``personnel_num, ride, speed``."""
    timed = ride_durations(facts)
    fast = timed.where(F.col("distance_val").isNotNull() & over_speed_limit("distance_val", "_micros", terms.speed_limit_kmh))
    return fast.select(
        F.col("driver_pers_num").alias("personnel_num"),
        F.col("ride_id").alias("ride"),
        average_speed("distance_val", "_micros").alias("speed"),
    )


def offence_counts(report: DataFrame) -> DataFrame:
    """Report rows per driver (NULL is one driver): ``personnel_num, offences``."""
    encoded, ks = encode_keys(report, ["personnel_num"])
    return encoded.groupBy(*ks).agg(
        F.first("personnel_num").alias("personnel_num"), F.count(F.lit(1)).alias("offences")
    ).drop(*ks)


def add_offence_counts(prior_counts: DataFrame, rows: DataFrame) -> DataFrame:
    """Per-driver offence counts after appending report ``rows`` (NULL is one driver)."""
    new, ks = encode_keys(offence_counts(rows).withColumnRenamed("offences", "_new"), ["personnel_num"])
    old, _ = encode_keys(prior_counts, ["personnel_num"])
    both = old.withColumnRenamed("personnel_num", "_old_p").join(new.withColumnRenamed("personnel_num", "_new_p"), ks, "full")
    return both.select(
        F.coalesce("_old_p", "_new_p").alias("personnel_num"),
        (F.coalesce("offences", F.lit(0)) + F.coalesce("_new", F.lit(0))).cast("bigint").alias("offences"),
    )


def count_earlier_offences(rows: DataFrame, prior_counts: DataFrame | None = None) -> DataFrame:
    """``violations_cnt`` = earlier report rows of the same driver (NULL is one driver).

    ``prior_counts`` (``personnel_num, offences``) holds the rows already
    reported, all for smaller rides.
    """
    ranked = ordinal_in_key(rows, ["personnel_num"], [F.col("ride")], F.floor(F.col("ride") / RIDE_BUCKET), "_n")
    ranked = ranked.withColumn("violations_cnt", F.col("_n") - 1)
    if prior_counts is not None:
        counts, ks = encode_keys(prior_counts, ["personnel_num"])
        ranked, _ = encode_keys(ranked, ["personnel_num"])
        ranked = ranked.join(counts.drop("personnel_num"), ks, "left").withColumn(
            "violations_cnt", F.col("violations_cnt") + F.coalesce(F.col("offences"), F.lit(0))
        )
    return ranked.select(*VIOLATIONS_COLUMNS)


def rep_drivers_violations(facts: DataFrame, terms: DriverTerms = CURRENT_TERMS) -> DataFrame:
    return count_earlier_offences(speeding_rides(facts, terms))


def extend_violations(report: DataFrame, facts: DataFrame) -> DataFrame:
    """Rows for rides after the report's last ride, continuing each driver's count."""
    last = high_watermark(report, "ride")
    new = facts if last is None else facts.where(F.col("ride_id") > F.lit(last))
    return count_earlier_offences(speeding_rides(new), offence_counts(report))


def rep_drivers_violations_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides averaging over 85 km/h, each with the driver's count of earlier offences."""
    return rep_drivers_violations(fact_rides_load(spark, source_dir))


def rep_drivers_violations_incremental(spark: SparkSession, source_dir: str, cut: dt.datetime = dt.datetime(2024, 1, 15)) -> DataFrame:
    """Report rides arriving before ``cut`` first, then append the later ones."""
    store = TableStore(spark)
    facts = store.replace("fact_rides", fact_rides_load(spark, source_dir))
    k = high_watermark(facts.where(F.col("ride_arrival_dt") < wall_time(cut)), "ride_id") or 0
    store.replace("rep_drivers_violations", rep_drivers_violations(facts.where(F.col("ride_id") <= k)))
    report = store.read("rep_drivers_violations")
    return store.append("rep_drivers_violations", extend_violations(report, facts))


def ride_speeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duration and exact average speed of every started ride."""
    timed = ride_durations(fact_rides_load(spark, source_dir))
    positive = F.col("_micros") > 0
    return timed.select(
        "ride_id",
        "driver_pers_num",
        (F.col("_micros") / 1_000_000).cast("double").alias("duration_seconds"),
        F.when(positive & F.col("distance_val").isNotNull(), average_speed("distance_val", "_micros")).alias("speed"),
    )


# --- payouts ----------------------------------------------------------------

def daily_driver_totals(facts: DataFrame) -> DataFrame:
    """Distance, revenue and ride count per driver (NULL as one) and start date."""
    started = facts.where(F.col("ride_start_dt").isNotNull())
    return started.groupBy(
        F.col("driver_pers_num").alias("personnel_num"), F.to_date("ride_start_dt").alias("report_dt")
    ).agg(
        F.sum("distance_val").alias("distance_sum"),
        F.sum("price_amt").alias("price_sum"),
        F.count(F.lit(1)).alias("rides_cnt"),
    )


def rep_drivers_payments(
    facts: DataFrame, drivers: DataFrame, as_of: dt.date, after: dt.date | None = None, terms: DriverTerms = CURRENT_TERMS
) -> DataFrame:
    """Payout per driver and closed day (before ``as_of``, after ``after``).

    Names and card come from the driver's current version, not the one valid
    that day; a ride without a driver is paid to no one but still reported.
    """
    days = facts.where(F.to_date("ride_start_dt") < F.lit(as_of))
    if after is not None:
        days = days.where(F.to_date("ride_start_dt") > F.lit(after))
    totals = daily_driver_totals(days).withColumn("amount", driver_payout("price_sum", "distance_sum", terms))
    current = drivers.where(F.col("deleted_flag") == "N").select(
        "personnel_num", "last_name", "first_name", "middle_name", "card_num"
    )
    return totals.join(current, "personnel_num", "left").select(*PAYMENTS_COLUMNS)


def rep_drivers_payments_load(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Daily driver payout for days closed before ``as_of``."""
    return rep_drivers_payments(fact_rides_load(spark, source_dir), dim_drivers_load(spark, source_dir), as_of)


def rep_drivers_payments_incremental(
    spark: SparkSession, source_dir: str, first_as_of: dt.date = INCREMENTAL_AS_OF, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Report days before ``first_as_of``, then append days closed since."""
    store = TableStore(spark)
    facts = store.replace("fact_rides", fact_rides_load(spark, source_dir))
    drivers = store.replace("dim_drivers", dim_drivers_load(spark, source_dir))
    report = store.replace("rep_drivers_payments", rep_drivers_payments(facts, drivers, first_as_of))
    last_day = high_watermark(report, "report_dt")
    return store.append("rep_drivers_payments", rep_drivers_payments(facts, drivers, as_of, after=last_day))


def driver_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distance, revenue and ride count per driver and day, before any tariff."""
    return daily_driver_totals(fact_rides_load(spark, source_dir)).select(
        "personnel_num", "report_dt", "distance_sum", "price_sum", "rides_cnt"
    )


# --- overtime ---------------------------------------------------------------

def shifts_with_next(shifts: DataFrame) -> DataFrame:
    """Each shift with its driver's next shift (by start, then waybill number)
    and the seconds worked within 24 hours of its start."""
    nxt = next_in_key(
        shifts,
        ["driver_pers_num"],
        [F.col("work_start_dt"), F.col("waybill_num")],
        day_index(F.col("work_start_dt")),
        {"next_waybill_num": "waybill_num", "next_start_dt": "work_start_dt", "next_end_dt": "work_end_dt"},
    )
    return nxt.withColumn(
        "worked_seconds", worked_in_24h("work_start_dt", "work_end_dt", "next_start_dt", "next_end_dt")
    )


def rep_drivers_overtime(shifts: DataFrame, as_of: dt.date, terms: DriverTerms = CURRENT_TERMS) -> DataFrame:
    """Shifts opening a 24-hour window with more hours worked than allowed, for closed days."""
    cutoff = dt.datetime.combine(as_of - dt.timedelta(days=1), dt.time())
    rows = shifts_with_next(shifts).where(
        (F.col("worked_seconds") > terms.overtime_limit_hours * 3600) & (F.col("work_start_dt") < wall_time(cutoff))
    )
    return rows.select(
        F.col("driver_pers_num").alias("personnel_num"),
        F.col("work_start_dt").alias("start_dt"),
        format_hh_mm("worked_seconds").alias("work_time"),
    )


def rep_drivers_overtime_load(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Overtime shifts: over 8 hours worked within 24 hours of a shift start."""
    return rep_drivers_overtime(fact_waybills_load(spark, source_dir), as_of)


def rep_drivers_overtime_incremental(
    spark: SparkSession, source_dir: str, first_as_of: dt.date = INCREMENTAL_AS_OF, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Report with ``first_as_of``, then append from shifts after the report's last start."""
    store = TableStore(spark)
    shifts = store.replace("fact_waybills", fact_waybills_load(spark, source_dir))
    report = store.replace("rep_drivers_overtime", rep_drivers_overtime(shifts, first_as_of))
    last = high_watermark(report, "start_dt")
    newer = shifts if last is None else shifts.where(F.col("work_start_dt") > wall_time(last))
    return store.append("rep_drivers_overtime", rep_drivers_overtime(newer, as_of))


def shift_worked_24h(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every shift with its driver's next shift and the time worked in 24 hours."""
    return shifts_with_next(fact_waybills_load(spark, source_dir)).select(
        "waybill_num", "driver_pers_num", "work_start_dt", "next_waybill_num",
        F.col("worked_seconds").cast("long").alias("worked_seconds"),
    )


MIN_REST_SECONDS = 8 * 3600


def shift_gaps(shifts: DataFrame) -> DataFrame:
    """Each shift with its driver's previous shift (by start, then waybill number)
    and the rest between them: negative when the shifts overlap."""
    prev = next_in_key(
        shifts,
        ["driver_pers_num"],
        [F.col("work_start_dt").desc(), F.col("waybill_num").desc()],
        -day_index(F.col("work_start_dt")),
        {"prev_waybill_num": "waybill_num", "_prev_end": "work_end_dt"},
    )
    rest = seconds_between("_prev_end", "work_start_dt")
    return prev.select(
        "waybill_num", "driver_pers_num", "work_start_dt", "prev_waybill_num",
        rest.alias("rest_seconds"),
        F.coalesce(rest < MIN_REST_SECONDS, F.lit(False)).alias("short_rest"),
    )


def driver_shift_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rest before every shift: time since the driver's previous shift ended,
    flagging rests under 8 hours (overlaps included), beside the overtime report."""
    return shift_gaps(fact_waybills_load(spark, source_dir))


# --- comparison of terms ------------------------------------------------------

def terms_comparison(
    facts: DataFrame, shifts: DataFrame, drivers: DataFrame, as_of: dt.date, terms: dict[str, DriverTerms]
) -> DataFrame:
    """Payout, speeding rides and overtime shifts per driver (NULL is one driver) under each of the named terms."""

    def part(name: str, rows: DataFrame, payout=None, violation: int = 0, overtime: int = 0) -> DataFrame:
        paid = F.lit(0) if payout is None else F.coalesce(payout, F.lit(0))
        return rows.select(
            F.lit(name).alias("terms"), "personnel_num", paid.cast("decimal(12,2)").alias("payout"),
            F.lit(violation).alias("violation"), F.lit(overtime).alias("overtime"),
        )

    parts = []
    for name, t in terms.items():
        parts += [
            part(name, rep_drivers_payments(facts, drivers, as_of, terms=t), payout=F.col("amount")),
            part(name, speeding_rides(facts, t), violation=1),
            part(name, rep_drivers_overtime(shifts, as_of, t), overtime=1),
        ]
    return reduce(DataFrame.unionByName, parts).groupBy("terms", "personnel_num").agg(
        F.sum("payout").alias("payout_sum"),
        F.sum("violation").alias("violations_cnt"),
        F.sum("overtime").alias("overtime_cnt"),
    )


def driver_terms_comparison(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """What each driver would be paid and charged with under the current and the proposed terms."""
    facts, shifts = rides_and_shifts(spark, source_dir)
    terms = {"current": CURRENT_TERMS, "proposed": PROPOSED_TERMS}
    return terms_comparison(materialize(facts), shifts, dim_drivers_load(spark, source_dir), as_of, terms)
