"""Data-quality views over the raw inputs and the loaded facts.

They make irregular input visible instead of letting the loads absorb it:
odd event sequences, overlapping shifts, licence spellings, expired licences,
late waybills, payment file inventories and the marks incremental loads use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwh.functions.keys import personnel_number, strip_trailing_cr
from fleetwh.functions.time import seconds_between
from fleetwh.operators.lineage import materialize
from fleetwh.operators.temporal import count_overlaps
from fleetwh.plans.facts import distinct_events, fact_waybills_load, payment_batch, waybill_batch
from fleetwh.sources.payments import FILE_KEY, PAYMENT_HEADER
from fleetwh.sources.tables import read_source

REGULAR_SEQUENCES = ["READY,BEGIN,END", "READY,CANCEL"]


def event_sequences(movement: DataFrame) -> DataFrame:
    """Per ride: its events joined by ',' in ``movement_id`` order and in time order.

    Rides pass a task one after the other, each with its handful of events, so
    a task's memory does not grow with its number of rides.
    """
    in_order = Window.partitionBy("ride").orderBy("movement_id")
    events = F.collect_list(F.struct("dt", "movement_id", "event")).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    rides = distinct_events(movement).select("ride", events.alias("_events"), F.row_number().over(in_order).alias("_place")).where("_place = 1")
    by_id = F.sort_array(F.transform("_events", lambda x: F.struct(x["movement_id"], x["event"])))
    return rides.select(
        "ride",
        F.array_join(F.transform(by_id, lambda x: x["event"]), ",").alias("event_seq"),
        F.array_join(F.transform(F.sort_array("_events"), lambda x: x["event"]), ",").alias("_seq_by_dt"),
    )


def sequence_anomalies(movement: DataFrame, rides: DataFrame) -> DataFrame:
    orders = rides.select(F.col("ride_id").alias("ride")).distinct().withColumn("in_rides", F.lit(True))
    # A ride without events has the empty sequence, which is irregular, too.
    seen = event_sequences(movement).join(orders, "ride", "full").select(
        "ride", F.coalesce("event_seq", F.lit("")).alias("event_seq"),
        F.coalesce("in_rides", F.lit(False)).alias("in_rides"),
        F.coalesce(F.col("event_seq") != F.col("_seq_by_dt"), F.lit(False)).alias("out_of_order"),
    )
    return seen.where(~F.col("event_seq").isin(REGULAR_SEQUENCES) | ~F.col("in_rides") | F.col("out_of_order"))


def event_sequence_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides whose events are irregular, out of time order, orphaned or missing."""
    return sequence_anomalies(read_source(spark, source_dir, "movement"), read_source(spark, source_dir, "rides"))


def shift_conflicts(shifts: DataFrame) -> DataFrame:
    by_car = count_overlaps(shifts, "waybill_num", "car_plate_num", "work_start_dt", "work_end_dt", "car_overlaps_cnt")
    by_driver = count_overlaps(
        shifts, "waybill_num", "driver_pers_num", "work_start_dt", "work_end_dt", "driver_overlaps_cnt"
    )
    both = shifts.select("waybill_num", "car_plate_num", "driver_pers_num").join(by_car, "waybill_num").join(
        by_driver, "waybill_num"
    )
    return both.where((F.col("car_overlaps_cnt") > 0) | (F.col("driver_overlaps_cnt") > 0)).select(
        "waybill_num", "car_plate_num", "driver_pers_num", "car_overlaps_cnt", "driver_overlaps_cnt"
    )


def waybill_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shifts overlapping another shift on the same car or of the same driver."""
    # Overlaps are counted in several passes over the shifts; the files are parsed only once.
    return shift_conflicts(materialize(fact_waybills_load(spark, source_dir)))


def driver_identity_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each personnel number with its raw licence spellings in the register and in waybills."""
    register = read_source(spark, source_dir, "drivers").select(
        F.col("driver_license").alias("raw"), F.lit(True).alias("_reg"), F.lit(0).alias("_wb")
    )
    waybills = waybill_batch(spark, source_dir).shifts.select(
        F.col("license_raw").alias("raw"), F.lit(False).alias("_reg"), F.lit(1).alias("_wb")
    )
    spellings = register.unionByName(waybills).withColumn("personnel_num", personnel_number("raw"))
    return spellings.groupBy("personnel_num").agg(
        F.countDistinct("raw").alias("spellings_cnt"),
        F.max("_reg").alias("in_register"),
        F.sum("_wb").cast("long").alias("waybills_cnt"),
    )


def expired_licence_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shifts driven on a licence that had expired by the shift's start date."""
    shifts = waybill_batch(spark, source_dir).shifts
    valid_to = F.when(
        F.col("validto_raw").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date("validto_raw", "yyyy-MM-dd")
    )
    return (
        shifts.withColumn("validto", valid_to)
        .where(F.col("validto") < F.to_date("work_start_dt"))
        .select("waybill_num", "driver_pers_num", "validto", "work_start_dt")
    )


def late_issued_waybills(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shifts whose waybill was issued only after the shift had started."""
    return (
        fact_waybills_load(spark, source_dir)
        .where(F.col("issue_dt") > F.col("work_start_dt"))
        .select(
            "waybill_num", "driver_pers_num", "car_plate_num", "issue_dt", "work_start_dt",
            seconds_between("work_start_dt", "issue_dt").alias("late_seconds"),
        )
    )


def payment_file_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """One line per payment file: deliveries, header, loaded and quarantined lines."""
    lines = read_source(spark, source_dir, "payment_lines")
    batch = payment_batch(spark, source_dir)
    copies = lines.groupBy(*FILE_KEY).agg(
        F.countDistinct("landed_at").alias("copies_cnt"), F.min("landed_at").alias("first_landed_at")
    )
    first = batch.lines.groupBy(*FILE_KEY).agg(
        F.countDistinct("line_no").alias("lines_cnt"),
        F.coalesce(
            F.max(F.when(F.col("line_no") == 1, strip_trailing_cr("line") == F.lit(PAYMENT_HEADER))), F.lit(False)
        ).alias("has_header"),
    )
    loaded = batch.payments.groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("loaded_cnt"))
    rejected = batch.quarantine.groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("quarantined_cnt"))
    return (
        copies.join(first, FILE_KEY)
        .join(loaded, FILE_KEY, "left")
        .join(rejected, FILE_KEY, "left")
        .select(
            *FILE_KEY, "copies_cnt", "first_landed_at", "lines_cnt", "has_header",
            F.coalesce("loaded_cnt", F.lit(0)).alias("loaded_cnt"),
            F.coalesce("quarantined_cnt", F.lit(0)).alias("quarantined_cnt"),
        )
    )


_WATERMARK_COLUMNS = {
    "car_pool": "update_dt",
    "drivers": "update_dt",
    "rides": "dt",
    "movement": "dt",
    "waybill_files": "landed_at",
    "payment_lines": "landed_at",
}


def source_watermarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest time and row count of each raw source: where incremental loads start."""
    marks = [
        read_source(spark, source_dir, table).agg(
            F.lit(table).alias("table_name"), F.max(col).alias("max_ts"), F.count(F.lit(1)).alias("rows_cnt")
        )
        for table, col in _WATERMARK_COLUMNS.items()
    ]
    out = marks[0]
    for m in marks[1:]:
        out = out.unionByName(m)
    return out
