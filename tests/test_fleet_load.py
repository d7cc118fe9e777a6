"""Busy and free cars against a count at every instant."""

import datetime as dt
import random

from fleetwh.plans.fleet_load import fleet_load
from fleetwh.plans.summaries import car_days

HOUR = dt.timedelta(hours=1)
START = dt.datetime(2024, 1, 5)
RIDES = "car_plate_num string, ride_arrival_dt timestamp_ntz, ride_end_dt timestamp_ntz"
SHIFTS = "car_plate_num string, work_start_dt timestamp_ntz, work_end_dt timestamp_ntz"


def counted(rides, shifts):
    covers = lambda times, t: {plate for plate, s, e in times if plate is not None and e is not None and s <= t < e}
    hour = lambda t: t.replace(minute=0, second=0, microsecond=0)
    hours = {hour(s) for _, s, _ in rides}
    levels = {h: [] for h in hours}
    for t in hours | {t for _, *both in rides + shifts for t in both if t is not None}:
        if hour(t) in levels:
            busy = covers(rides, t)
            levels[hour(t)].append((len(busy), len(covers(shifts, t) - busy)))
    return sorted((h, max(b for b, _ in n), min(f for _, f in n)) for h, n in levels.items())


def load(spark, rides, shifts):
    return sorted(map(tuple, fleet_load(spark.createDataFrame(rides, RIDES), spark.createDataFrame(shifts, SHIFTS)).collect()))


def test_random_rides_and_shifts(spark):
    rng = random.Random(6)

    def times(most_hours, longest):
        start = START + dt.timedelta(minutes=rng.randrange(0, most_hours * 60, 10), microseconds=rng.choice([0, 0, 1, 999_999]))
        end = rng.choice([None, *[start + dt.timedelta(minutes=rng.randrange(-10, longest, 10))] * 9])
        return rng.choice(["A", "B", "C", "D", "E", None]), start, end

    rides, shifts = [times(20, 100) for _ in range(60)], [times(30, 600) for _ in range(20)]
    assert load(spark, rides, shifts) == counted(rides, shifts)


def test_far_off_end_and_no_rides(spark):
    rides = [("A", START, START + HOUR)]
    shifts = [("B", START - HOUR, dt.datetime(9999, 1, 1)), ("A", START, START + HOUR / 2)]
    assert load(spark, rides, shifts) == [(START, 1, 1)]
    assert load(spark, [], shifts) == []


def test_car_days_of_a_shift_with_a_far_off_end(spark):
    facts = spark.createDataFrame([("A", START, START + HOUR)], RIDES)
    shifts = spark.createDataFrame(
        [("1", "A", START, dt.datetime(9999, 1, 1)), ("2", "B", START + 24 * HOUR, START + 49 * HOUR)], "waybill_num string, " + SHIFTS
    )
    found = {(r.car_plate_num, r.day.day): (r.busy_seconds, r.shift_seconds) for r in car_days(facts, shifts).collect()}
    day = 24 * 3600
    assert found == {("A", 5): (3600, day), ("A", 6): (0, day), ("A", 7): (0, day), ("B", 6): (0, day), ("B", 7): (0, 3600)}
    assert car_days(facts, shifts.limit(0)).count() == 1
