"""How many cars are busy and how many stand free at once, to size the fleet and plan shifts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwh.functions.time import MICROS_PER_HOUR, micros_between, wall_time
from fleetwh.operators.lineage import materialize
from fleetwh.operators.ordered import running_totals_in_key
from fleetwh.plans.facts import rides_and_shifts

_EPOCH = dt.datetime(1970, 1, 1)
_MICROS_PER_MINUTE = MICROS_PER_HOUR // 60


def _micros(time: str) -> Column:
    return micros_between(wall_time(_EPOCH), time)


def _hour(micros: Column) -> Column:
    return F.floor((micros - F.pmod(micros, F.lit(MICROS_PER_HOUR))) / MICROS_PER_HOUR)


def _hourly_pieces(facts: DataFrame, shifts: DataFrame) -> DataFrame:
    """``plate, hour, start, end, is_ride``: rides and shifts cut at full hours, in microseconds of the hour.

    Only hours between the first and the last arrival are listed, so a shift with a mistyped, far-off end stays small.
    """
    first, last = facts.agg(F.min(_hour(_micros("ride_arrival_dt"))), F.max(_hour(_micros("ride_arrival_dt")))).first()
    bounds = (0, 0) if first is None else (first * MICROS_PER_HOUR, (last + 1) * MICROS_PER_HOUR)
    rides = facts.select("car_plate_num", _micros("ride_arrival_dt"), _micros("ride_end_dt"), F.lit(True))
    both = rides.union(shifts.select("car_plate_num", _micros("work_start_dt"), _micros("work_end_dt"), F.lit(False)))
    inside = (
        both.toDF("plate", "start", "end", "is_ride").where("plate is not null and start < end")
        .withColumns({"start": F.greatest("start", F.lit(bounds[0])), "end": F.least("end", F.lit(bounds[1]))})
        .where("start < end")
    )
    hours = F.explode(F.sequence(_hour(F.col("start")), _hour(F.col("end") - 1))).alias("hour")
    of_hour = lambda c: F.col(c) - F.col("hour") * MICROS_PER_HOUR
    return inside.select("*", hours).select(
        "plate", "hour", F.greatest(of_hour("start"), F.lit(0)).alias("start"),
        F.least(of_hour("end"), F.lit(MICROS_PER_HOUR)).alias("end"), "is_ride",
    )


def fleet_load(facts: DataFrame, shifts: DataFrame) -> DataFrame:
    """``hour_dt, busy_max, free_min`` for each clock hour in which a car arrived for a ride.

    A car is busy from a ride's arrival up to its end, and free while a shift of it
    runs and it isn't busy. Starts count, ends don't; a car counts once, however
    many of its rides or shifts overlap. Rides and shifts without a plate or an end,
    or that end before they start, cover no time.

    Free cars are those with a ride or a shift, less the busy ones. So each piece
    tells where it adds to what the car's earlier pieces of the hour cover, and
    running sums of these changes give both numbers at every instant. A busy car is
    spread over its hours, and an hour over its minutes.
    """
    before = Window.partitionBy("plate", "hour").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    pieces = _hourly_pieces(facts, shifts).withColumns({
        "new": F.greatest("start", F.max("end").over(before)),
        "new_ride": F.greatest("start", F.max(F.when(F.col("is_ride"), F.col("end"))).over(before)),
    })

    def change(at: str, busy: int, present: int, condition: str) -> Column:
        step = F.struct(F.col(at).alias("at"), F.lit(busy).alias("busy"), F.lit(present).alias("present"))
        return F.when(F.expr(condition), step)

    adds, adds_ride = "new < end", "is_ride and new_ride < end"
    changes = F.array_compact(F.array(
        change("new", 0, 1, adds), change("end", 0, -1, adds), change("new_ride", 1, 0, adds_ride), change("end", -1, 0, adds_ride)
    ))
    moved = (
        pieces.select("hour", F.explode(changes).alias("change")).select("hour", "change.*")
        .where(F.col("at") < MICROS_PER_HOUR)  # the next hour counts anew
        .groupBy("hour", "at").agg(F.sum("busy").alias("busy"), F.sum("present").alias("present"))
    )
    zero = F.lit(0).cast("long")
    wanted = facts.select(_hour(_micros("ride_arrival_dt")).alias("hour")).where("hour is not null").distinct()
    starts = wanted.select("hour", zero.alias("at"), zero.alias("busy"), zero.alias("present"))
    levels = running_totals_in_key(
        moved.join(wanted, "hour", "left_semi").unionByName(starts), ["hour"], "at", F.floor(F.col("at") / _MICROS_PER_MINUTE),
        {"busy_now": F.col("busy"), "present_now": F.col("present")}, {"busy_now": "bigint", "present_now": "bigint"},
    )
    return levels.groupBy("hour").agg(
        F.max("busy_now").alias("busy_max"), F.min(F.col("present_now") - F.col("busy_now")).alias("free_min")
    ).select(F.timestamp_add("HOUR", F.col("hour"), wall_time(_EPOCH)).alias("hour_dt"), "busy_max", "free_min")


def fleet_peak_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per hour, the most cars busy at once and the fewest standing free."""
    facts, shifts = rides_and_shifts(spark, source_dir)
    return fleet_load(materialize(facts.select("car_plate_num", "ride_arrival_dt", "ride_end_dt")), shifts)
