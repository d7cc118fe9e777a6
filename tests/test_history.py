"""Type 2 histories: closing versions, retired cars, incremental extension."""

import datetime as dt

from fleetwh.functions.time import OPEN_END
from fleetwh.plans.dimensions import dim_cars, dim_clients, dim_drivers

T = dt.datetime
D = dt.date
CAR_SCHEMA = "plate_num string, model string, revision_dt date, register_dt date, finished_flg string, update_dt timestamp_ntz"
DRIVER_SCHEMA = (
    "driver_license string, first_name string, last_name string, middle_name string, driver_valid_to date, "
    "card_num string, birth_dt date, update_dt timestamp_ntz"
)


def test_driver_history_closes_at_next_version(spark):
    # Made-up driver records.
    rows = [
        ("63 01 000001", "Ann", "Lee", None, D(2030, 1, 1), "4000 0000 0000 0001", D(1990, 1, 1), T(2024, 1, 1)),
        ("63 01  000001", "Ann", "Lee", None, D(2030, 1, 1), "4000 0000 0000 0002", D(1990, 1, 1), T(2024, 1, 10)),
        ("63 01  000001", "Ann", "Lee", None, D(2030, 1, 1), "4000 0000 0000 0002", D(1990, 1, 1), T(2024, 1, 10)),
    ]
    out = dim_drivers(spark.createDataFrame(rows, DRIVER_SCHEMA)).orderBy("start_dt").collect()
    assert [(r.personnel_num, r.start_dt, r.end_dt, r.deleted_flag, r.card_num) for r in out] == [
        ("6301000001", T(2024, 1, 1), T(2024, 1, 10), "Y", "4000000000000001"),
        ("6301000001", T(2024, 1, 10), OPEN_END, "N", "4000000000000002"),
    ]


def test_retired_car_keeps_two_open_rows(spark):
    rows = [
        ("A001AA63", "M1", None, None, "N", T(2024, 1, 1)),
        ("A001AA63", "M1", None, None, "N", T(2024, 1, 5)),
        ("A001AA63", "M1", None, None, "Y", T(2024, 1, 9)),
    ]
    out = dim_cars(spark.createDataFrame(rows, CAR_SCHEMA)).orderBy("start_dt").collect()
    assert [(r.start_dt, r.end_dt, r.deleted_flag) for r in out] == [
        (T(2024, 1, 1), T(2024, 1, 5), "N"),
        (T(2024, 1, 5), OPEN_END, "N"),
        (T(2024, 1, 9), OPEN_END, "Y"),
    ]


def test_clients_tile_time_with_one_open_version(spark):
    # Made-up phones and cards; one phone orders twice at the same second.
    rows = [
        (1, T(2024, 1, 1, 10), "+70000000001", "1111 2222", "a", "b", None, None),
        (2, T(2024, 1, 1, 10), "+70000000001", "0000", "a", "b", None, None),
        (3, T(2024, 1, 2, 10), "+70000000001", None, "a", "b", None, None),
        (4, T(2024, 1, 3, 10), "+70000000002", "3333", "a", "b", None, None),
    ]
    schema = ("ride_id long, dt timestamp_ntz, client_phone string, card_num string, point_from string, "
              "point_to string, distance decimal(9,2), price decimal(12,2)")
    out = dim_clients(spark.createDataFrame(rows, schema)).orderBy("phone_num", "start_dt", "card_num").collect()
    assert [(r.phone_num, r.card_num, r.start_dt, r.end_dt, r.deleted_flag) for r in out] == [
        ("+70000000001", "0000", T(2024, 1, 1, 10), T(2024, 1, 1, 10), "Y"),
        ("+70000000001", "11112222", T(2024, 1, 1, 10), T(2024, 1, 2, 10), "Y"),
        ("+70000000001", None, T(2024, 1, 2, 10), OPEN_END, "N"),
        ("+70000000002", "3333", T(2024, 1, 3, 10), OPEN_END, "N"),
    ]


def test_histories_tile_time_with_one_open_version(spark, data_root):
    import os
    from collections import defaultdict

    from fleetwh.plans.dimensions import dim_clients_load, dim_drivers_load

    folder = os.path.join(data_root, "odd")
    for table, key in ((dim_drivers_load(spark, folder), "personnel_num"), (dim_clients_load(spark, folder), "phone_num")):
        versions = defaultdict(list)
        for r in table.select(key, "start_dt", "end_dt", "deleted_flag").collect():
            versions[r[0]].append((r.start_dt, r.end_dt, r.deleted_flag))
        for rows in versions.values():
            rows.sort(key=lambda v: (v[0], v[1]))
            assert [v[2] for v in rows].count("N") == 1 and rows[-1][1] == OPEN_END
            for (_, end, _), (nxt, _, _) in zip(rows, rows[1:]):
                assert end == nxt
