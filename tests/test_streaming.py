"""Streaming loads over small landing folders: each file once, restarts add nothing."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from fleetwh.sources.tables import SOURCE_SCHEMAS
from fleetwh.streaming import jobs
from tests.test_sources import WAYBILL


def _land(folder, name, body, mtime):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(body)
    os.utime(path, (mtime, mtime))


def test_waybill_files_stream_once_and_survive_restart(spark, scratch):
    landing, out, cp = (os.path.join(scratch, p) for p in ("landing", "out", "checkpoint"))
    os.makedirs(landing)
    now = time.time() - 3600
    # Made-up waybill files: a good one, a truncated one, and a later copy of the good one.
    _land(landing, "wb000000000001.xml", WAYBILL, now)
    _land(landing, "wb000000000002.xml", WAYBILL[:120], now + 1)
    for _ in range(2):
        jobs.start_waybill_ingest(jobs.landed_file_stream(spark, landing, "*.xml", 1), out, cp).awaitTermination()
    os.makedirs(os.path.join(landing, "later"))
    _land(os.path.join(landing, "later"), "wb000000000001.xml", WAYBILL.replace("A001AA63", "X"), now + 2)
    _land(os.path.join(landing, "later"), "wb000000000003.xml", WAYBILL.replace("A001AA63", "B002BB63"), now + 3)
    jobs.start_waybill_ingest(jobs.landed_file_stream(spark, landing + "/later", "*.xml", 1), out, cp + "2").awaitTermination()
    # The later copy is skipped, the new file beside it loads although its checkpoint counts from 0 again.
    fact = jobs.waybill_stream_fact(spark, out).collect()
    assert sorted((r.waybill_num, r.car_plate_num) for r in fact) == [("wb000000000001", "A001AA63"), ("wb000000000003", "B002BB63")]
    assert [r.reason for r in jobs.waybill_stream_quarantine(spark, out).collect()] == ["malformed"]


def test_payment_file_split_over_batches_loads_in_full(spark, scratch):
    schema = "file_name string, folder string, line_no int, line string, landed_at timestamp_ntz"
    t, name = dt.datetime(2024, 1, 15, 10, 33), "payment_2024-01-15_10-30.csv"
    # Made-up lines: a header, two payments, one of them repeated in the next slice, and a later copy of the file.
    line = lambda n, card, at=t: (name, "acq", n, f"15.01.2024 10:29:00\t{card}\t5.00", at)
    slices = [[(name, "acq", 1, "h", t), line(2, "42")], [line(2, "42"), line(3, "43")], [line(2, "99", t + dt.timedelta(hours=1))]]
    out, landing = os.path.join(scratch, "out"), os.path.join(scratch, "landing")
    for i, rows in enumerate(slices):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        src = spark.readStream.schema(schema).parquet(landing)
        jobs.start_payment_ingest(src, out, os.path.join(scratch, "checkpoint")).awaitTermination()
    assert sorted(r.card_num for r in jobs.payment_stream_fact(spark, out).collect()) == ["42", "43"]


def test_payment_stream_ids_grow_by_batch(spark, scratch):
    landing, out, cp = (os.path.join(scratch, p) for p in ("landing", "out", "checkpoint"))
    schema = "file_name string, folder string, line_no int, line string, landed_at timestamp_ntz"
    t = dt.datetime(2024, 1, 15, 10, 33)
    # Made-up payment lines in two files landing one after the other.
    files = [
        [("payment_2024-01-15_10-30.csv", "acq", 1, "h", t), ("payment_2024-01-15_10-30.csv", "acq", 2, "15.01.2024 10:29:00\t42\t5.00", t)],
        [("payment_2024-01-15_11-00.csv", "acq", 1, "h", t), ("payment_2024-01-15_11-00.csv", "acq", 2, "15.01.2024 10:01:00\t41\t7.00", t)],
    ]
    base = time.time() - 3600
    for i, rows in enumerate(files):
        path = os.path.join(landing, f"slice{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (base + i, base + i))
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(landing)
    jobs.start_payment_ingest(src, out, cp).awaitTermination()
    fact = sorted((r.transaction_id, r.card_num) for r in jobs.payment_stream_fact(spark, out).collect())
    assert [c for _, c in fact] == ["42", "41"] and len({i for i, _ in fact}) == 2
    totals = jobs.payment_stream_slot_totals(spark, out).orderBy("slot_dt").collect()
    # 10:01 belongs to the 10:30 slot, already holding 10:29: the later batch updates that row.
    assert [(r.slot_dt, r.payments_cnt, r.amount_sum) for r in totals] == [(dt.datetime(2024, 1, 15, 10, 30), 2, 12)]
    assert jobs.payment_stream_fact(spark, out).where(F.col("card_num") == "41").count() == 1


def test_a_replayed_epoch_is_read_once(spark, scratch):
    from pyspark.sql import types as T

    from fleetwh.streaming.epochs import EpochTables

    schema = T.StructType([T.StructField("n", T.LongType())])
    tables = EpochTables(spark, os.path.join(scratch, "epochs"))
    crashed = tables.begin(0, "s", 0)
    crashed.write("numbers", spark.createDataFrame([(1,), (2,)], schema))  # never committed
    assert tables.next_epoch("s", 0) == 0
    replay = tables.begin(0, "s", 0)
    replay.write("numbers", spark.createDataFrame([(1,), (2,)], schema))
    replay.commit()
    assert tables.next_epoch("s", 0) is None and tables.next_epoch("another", 0) == tables.next_epoch("s", 1) == 1
    later = tables.begin(1, "s", 1)
    later.write("numbers", spark.createDataFrame([(3,)], schema))
    later.commit()
    assert sorted(r.n for r in tables.read("numbers", schema).collect()) == [1, 2, 3]
    assert sorted(r.n for r in tables.read("numbers", schema, before=1).collect()) == [1, 2]


def test_state_of_untouched_keys_stays_where_it_was(spark, scratch):
    from pyspark.sql import types as T

    from fleetwh.streaming.epochs import EpochTables, state_parts

    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField("n", T.LongType())])
    tables = EpochTables(spark, os.path.join(scratch, "epochs"))
    first = tables.begin(0, "s", 0)
    first.write_state("counts", spark.createDataFrame([(f"k{i}", i) for i in range(500)], schema), "key")
    first.commit()
    before = tables.state_folders()
    one = spark.createDataFrame([("k7", 1000)], schema)
    parts = state_parts(one, "key")
    kept = tables.state("counts", schema, parts)
    assert len(parts) == 1 and 0 < kept.count() < 100
    second = tables.begin(1, "s", 1)
    second.write_state("counts", kept.where("key != 'k7'").union(one), "key", parts)
    second.commit()
    after = tables.state_folders()
    assert {p for p in after if after[p] != before[p]} == {f"counts/{p}" for p in parts}
    assert {r.key: r.n for r in tables.state("counts", schema).collect()} == {f"k{i}": i if i != 7 else 1000 for i in range(500)}


def test_ride_fold_holds_a_ride_until_its_late_event_arrives(spark, scratch):
    from decimal import Decimal

    out, cp, landing = (os.path.join(scratch, p) for p in ("out", "checkpoint", "landing"))
    move = "movement_id long, ride long, car_plate_num string, event string, dt timestamp_ntz"
    t = dt.datetime(2024, 1, 10, 8)
    # Made-up event log in three landings: ride 1 takes 51 hours, and ride 2's events
    # more than the allowed lateness after its start come before its END.
    landings = [
        [(1, 1, "A1", "READY", t), (2, 1, "A1", "BEGIN", t + dt.timedelta(minutes=5))],
        [(3, 2, "A1", "READY", t + dt.timedelta(hours=50)), (4, 2, "A1", "CANCEL", t + dt.timedelta(hours=50, minutes=2))],
        [(5, 1, "A1", "END", t + dt.timedelta(hours=51)), (6, 3, "A1", "READY", t + dt.timedelta(days=9))],
    ]
    base = time.time() - 3600
    for i, rows in enumerate(landings):
        path = os.path.join(landing, f"slice{i}")
        spark.createDataFrame(rows, move).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (base + i, base + i))
    rides = spark.createDataFrame(
        [(r, t, f"+7000000000{r}", None, "a", "b", Decimal("5.00"), Decimal("300.00")) for r in (1, 2, 3)],
        "ride_id long, dt timestamp_ntz, client_phone string, card_num string, point_from string, point_to string, "
        "distance decimal(9,2), price decimal(12,2)",
    )
    shifts = spark.createDataFrame(
        [], "waybill_num string, issue_dt timestamp_ntz, car_plate_num string, work_start_dt timestamp_ntz, "
            "work_end_dt timestamp_ntz, driver_pers_num string")
    src = spark.readStream.schema(move).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(landing)
    jobs.start_ride_event_fold(src, rides, shifts, out, cp).awaitTermination()
    before_flush = {(r.ride_arrival_dt, r.ride_start_dt, r.ride_end_dt) for r in jobs.ride_stream_fact(spark, out).collect()}
    # Ride 1 was held while its END was missing, and is complete once final.
    assert before_flush == {(t, t + dt.timedelta(minutes=5), t + dt.timedelta(hours=51)),
                            (t + dt.timedelta(hours=50), None, t + dt.timedelta(hours=50, minutes=2))}
    jobs.flush_ride_events(spark, out, rides, shifts)
    assert jobs.ride_stream_fact(spark, out).count() == 2  # ride 3 is a lone READY: no fact


def test_a_log_in_one_batch_is_flushed_and_later_events_still_load(spark, scratch):
    from decimal import Decimal

    out, landing = os.path.join(scratch, "out"), os.path.join(scratch, "landing")
    move = "movement_id long, ride long, car_plate_num string, event string, dt timestamp_ntz"
    order = "ride_id long, dt timestamp_ntz, client_phone string, card_num string, point_from string, point_to string, distance decimal(9,2), price decimal(12,2)"
    shift = "waybill_num string, issue_dt timestamp_ntz, car_plate_num string, work_start_dt timestamp_ntz, work_end_dt timestamp_ntz, driver_pers_num string"
    t = dt.datetime(2024, 1, 10, 8)
    rides = spark.createDataFrame([(r, t, "+7", None, "a", "b", Decimal(5), Decimal(300)) for r in (1, 2)], order)
    # A made-up shift whose end was mistyped.
    shifts = spark.createDataFrame([("w", t, "A1", t - dt.timedelta(hours=1), dt.datetime(9999, 1, 1), "7")], shift)
    for ride in (1, 2):
        events = [(2 * ride, ride, "A1", "READY", t), (2 * ride + 1, ride, "A1", "CANCEL", t + dt.timedelta(minutes=ride))]
        spark.createDataFrame(events, move).coalesce(1).write.mode("append").parquet(landing)
        source = spark.readStream.schema(move).parquet(landing)
        jobs.start_ride_event_fold(source, rides, shifts, out, os.path.join(scratch, "checkpoint")).awaitTermination()
        jobs.flush_ride_events(spark, out, rides, shifts)
        facts = jobs.ride_stream_fact(spark, out).collect()
        assert len(facts) == len({r.ride_id for r in facts}) == ride
        assert {r.driver_pers_num for r in facts} == {"7"}


def test_lines_seen_before_are_not_broadcast(spark, scratch):
    at = dt.datetime(2024, 1, 5)
    batch = spark.createDataFrame([("f", "a", i, "x", at) for i in range(1, 5)], SOURCE_SCHEMAS["payment_lines"])
    batch.where("line_no < 3").select(*jobs.PAYMENT_LINE_SCHEMA.fieldNames()).write.parquet(f"{scratch}/seen")
    fresh = jobs.unseen_lines(batch, spark.read.parquet(f"{scratch}/seen"))
    assert sorted(r.line_no for r in fresh.collect()) == [3, 4]
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert [line for line in plan.splitlines() if "LeftAnti" in line and "BroadcastHashJoin" in line] == []
