"""Event folding, driver lookup and replay removal on small hand-built logs."""

import datetime as dt
import os
from decimal import Decimal

from fleetwh.plans.facts import fact_rides, late_rides_after_cut

T = dt.datetime
MOVE = "movement_id long, ride long, car_plate_num string, event string, dt timestamp_ntz"
RIDES = ("ride_id long, dt timestamp_ntz, client_phone string, card_num string, point_from string, point_to string, "
         "distance decimal(9,2), price decimal(12,2)")
SHIFTS = ("waybill_num string, issue_dt timestamp_ntz, car_plate_num string, work_start_dt timestamp_ntz, "
          "work_end_dt timestamp_ntz, driver_pers_num string")


def order(i, when):
    # Made-up orders.
    return (i, when, f"+7000000000{i}", None, "from", "to", Decimal("10.00"), Decimal("300.00"))


def events(ride, plate, seq, start_id, at):
    return [(start_id + k, ride, plate, e, at + dt.timedelta(minutes=5 * k)) for k, e in enumerate(seq)]


def facts_of(spark, movement, rides, shifts=()):
    out = fact_rides(
        spark.createDataFrame(movement, MOVE), spark.createDataFrame(rides, RIDES), spark.createDataFrame(list(shifts), SHIFTS)
    )
    return sorted(
        ((r.ride_arrival_dt, r.ride_start_dt, r.ride_end_dt, r.car_plate_num, r.driver_pers_num) for r in out.collect()),
        key=str,
    )


def test_each_event_pattern(spark):
    t = T(2024, 1, 10, 8)
    seqs = {
        1: ["READY", "BEGIN", "END"],
        2: ["READY", "CANCEL"],
        3: ["READY"],
        4: ["READY", "BEGIN"],
        5: ["READY", "BEGIN", "CANCEL"],
        6: ["READY", "END"],
        7: ["BEGIN", "END"],
    }
    movement = []
    for ride, seq in seqs.items():
        movement += events(ride, f" P{ride} ", seq, ride * 10, t + dt.timedelta(hours=ride))
    movement.append(movement[0])  # an exact repeated event counts once
    rides = [order(i, t) for i in seqs]
    m = dt.timedelta(minutes=5)

    def h(r):
        return t + dt.timedelta(hours=r)

    assert facts_of(spark, movement, rides) == sorted([
        (h(1), h(1) + m, h(1) + 2 * m, "P1", None),
        (h(2), None, h(2) + m, "P2", None),
        (h(5), h(5) + m, h(5) + 2 * m, "P5", None),
        (h(5) + m, None, h(5) + 2 * m, "P5", None),
        (h(6), h(6) + m, None, "P6", None),
    ], key=str)


def test_driver_lookup_bounds_and_overlaps(spark):
    shifts = [
        ("wb1", T(2024, 1, 10, 7), "A1", T(2024, 1, 10, 8), T(2024, 1, 10, 14), "D1"),
        ("wb2", T(2024, 1, 10, 7), "A2", T(2024, 1, 10, 0), T(2024, 1, 10, 9), "D2"),
        ("wb3", T(2024, 1, 10, 7), "A2", T(2024, 1, 10, 8), T(2024, 1, 10, 14), "D3"),
    ]
    arrivals = [(1, "A1", T(2024, 1, 10, 8)), (2, "A1", T(2024, 1, 10, 14)), (3, "A1", T(2024, 1, 10, 14, 0, 1)),
                (4, "A2", T(2024, 1, 10, 8, 30))]
    movement = []
    for ride, plate, at in arrivals:
        movement += [(ride * 10, ride, plate, "READY", at), (ride * 10 + 1, ride, plate, "CANCEL", at + dt.timedelta(minutes=1))]
    rides = [order(i, T(2024, 1, 10, 7)) for i, _, _ in arrivals]
    got = {(a, d) for a, _, _, _, d in facts_of(spark, movement, rides, shifts)}
    assert got == {(T(2024, 1, 10, 8), "D1"), (T(2024, 1, 10, 14), "D1"), (T(2024, 1, 10, 14, 0, 1), None),
                   (T(2024, 1, 10, 8, 30), "D2")}


def test_replayed_order_is_kept_once_with_the_first_id(spark):
    t = T(2024, 1, 10, 8)
    movement = events(1, "A1", ["READY", "BEGIN", "END"], 10, t) + events(2, "A1", ["READY", "BEGIN", "END"], 20, t)
    rides = [order(1, t), order(2, t)]
    out = fact_rides(spark.createDataFrame(movement, MOVE), spark.createDataFrame(rides, RIDES),
                     spark.createDataFrame([], SHIFTS)).collect()
    assert [(r.ride_id, r.client_phone_num) for r in out] == [(1, "+70000000001")]


def test_late_rides_read_parsed_shifts_instead_of_waybill_files(spark, data_root):
    late = late_rides_after_cut(spark, os.path.join(data_root, "odd"))
    assert not [file for file in late.inputFiles() if "waybill_files" in file]
