"""Half-hour payment slots: which files the loaded payments imply, and where
that guess disagrees with the files that really delivered them.

Payment files are named after the end of their half hour. Guessing loaded
files from transaction times ignores seconds and late lines; these views
measure that guess against the recorded source file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwh.functions.time import half_hour_slot, parse_timestamp_ntz, payment_file_name, wall_time
from fleetwh.plans.facts import INCREMENTAL_CUT, fact_payments_load
from fleetwh.sources.payments import FILE_KEY, parse_payment_lines
from fleetwh.sources.tables import read_source


def slots_of(payments: DataFrame) -> DataFrame:
    slots = payments.select(half_hour_slot("transaction_dt").alias("slot_dt")).distinct()
    return slots.select("slot_dt", payment_file_name("slot_dt").alias("file_name"))


def loaded_payment_slots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct half-hour slots of the payment fact and the file names inferred from them."""
    return slots_of(fact_payments_load(spark, source_dir))


def pending_payment_files_by_slot(spark: SparkSession, source_dir: str, cut: dt.datetime = INCREMENTAL_CUT) -> DataFrame:
    """File names still to download when loaded files are guessed from payment slots.

    The existing fact holds the files first landed before ``cut``; every listed
    name whose slot file name is not among the guessed ones is pending.
    """
    lines = read_source(spark, source_dir, "payment_lines")
    first = lines.groupBy(*FILE_KEY).agg(F.min("landed_at").alias("_first"))
    early = lines.join(first.where(F.col("_first") < wall_time(cut)).select(*FILE_KEY), FILE_KEY, "left_semi")
    guessed = slots_of(parse_payment_lines(early).payments).select("file_name")
    listed = lines.select("file_name").distinct()
    return listed.subtract(guessed)


def payment_slot_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments whose guessed slot differs from the slot in their file's name."""
    fact = fact_payments_load(spark, source_dir)
    stamp = F.regexp_extract("source_file", r"payment_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2})\.csv$", 1)
    file_slot = F.when(stamp != "", parse_timestamp_ntz(stamp, "yyyy-MM-dd_HH-mm"))
    return (
        fact.select(
            "transaction_id", "source_file", "transaction_dt",
            file_slot.alias("file_slot"), half_hour_slot("transaction_dt").alias("guessed_slot"),
        )
        .where(~F.col("file_slot").eqNullSafe(F.col("guessed_slot")))
    )


def slot_totals(payments: DataFrame) -> DataFrame:
    """Count and sum of payments per half-hour slot."""
    return payments.groupBy(half_hour_slot("transaction_dt").alias("slot_dt")).agg(
        F.count(F.lit(1)).alias("payments_cnt"), F.sum("transaction_amt").cast("decimal(22,2)").alias("amount_sum")
    )

