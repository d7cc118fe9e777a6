"""Parse landed XML waybills into driver shifts, quarantining bad files whole.

A waybill file looks like::

    <waybills>
      <waybill issuedt="yyyy-MM-dd HH:mm:ss">
        <car/> <model/>
        <driver><name/><license/><validto/></driver>
        <period><start/><stop/></period>
      </waybill>
    </waybills>

Files are parsed on the executors with ``from_xml`` into a declared schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwh.functions.keys import personnel_number
from fleetwh.functions.time import parse_timestamp_ntz

WAYBILL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_S = T.StringType()
WAYBILL_SCHEMA = T.StructType([
    T.StructField("_issuedt", _S),
    T.StructField("car", _S),
    T.StructField("model", _S),
    T.StructField("driver", T.StructType([
        T.StructField("name", _S), T.StructField("license", _S), T.StructField("validto", _S),
    ])),
    T.StructField("period", T.StructType([T.StructField("start", _S), T.StructField("stop", _S)])),
])
FILE_SCHEMA = T.StructType([
    T.StructField("waybill", T.ArrayType(WAYBILL_SCHEMA)),
    T.StructField("_corrupt_record", _S),
])
# Text is kept as written (licence spellings matter); malformed files land in _corrupt_record.
_XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "ignoreSurroundingSpaces": "false"}

# Comments and processing instructions vanish and character data leaves a mark; what is left must be one root element.
_NO_MARKUP = r"(?s)<!--.*?-->|<\?.*?\?>|<!\[CDATA(\[).*?\]\]>"
_ONE_ROOT = r"""(?s)\A\x{FEFF}?\s*(?:<!DOCTYPE[^>]*>\s*)?<([^\s/>]+)(?>(?:[^>"']++|"[^"]*"|'[^']*')*+(?<=/)>|.*?</\1\s*>)\s*\z"""

SHIFT_COLUMNS = ["waybill_num", "issue_dt", "car_plate_num", "work_start_dt", "work_end_dt", "driver_pers_num"]


@dataclass
class WaybillBatch:
    """Result of parsing landed waybill files.

    ``shifts`` has the ``fact_waybills`` columns plus ``file_name``,
    ``landed_at``, the raw licence text and ``validto``; ``quarantine`` has
    ``file_name, landed_at, reason``.
    """

    shifts: DataFrame
    quarantine: DataFrame

    def fact(self) -> DataFrame:
        return self.shifts.select(*SHIFT_COLUMNS)


def earliest_copies(files: DataFrame) -> DataFrame:
    """One row per file name: its earliest landed copy (copies landing together are identical)."""
    return files.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.min_by("body", "landed_at").alias("body"),
    )


def _complete(w: Column) -> Column:
    required = [w["_issuedt"], w["car"], w["driver"]["license"], w["period"]["start"], w["period"]["stop"]]
    present = required[0].isNotNull()
    for c in required[1:]:
        present = present & c.isNotNull()
    times = [w["_issuedt"], w["period"]["start"], w["period"]["stop"]]
    parsed = F.lit(True)
    for c in times:
        parsed = parsed & parse_timestamp_ntz(c, WAYBILL_TIME_FORMAT).isNotNull()
    return present & parsed


def parse_waybill_files(files: DataFrame, dedupe: bool = True) -> WaybillBatch:
    """Parse ``file_name, landed_at, body`` rows into shifts and a quarantine list.

    Each file name is loaded once, from its earliest landed copy (``dedupe``).
    A file yields one shift per ``waybill`` element. A file that is empty, not
    well-formed, lacks a required value or holds an unparsable time yields no
    shift and is quarantined whole, with reason ``empty``, ``malformed`` or
    ``incomplete``.
    """
    first = earliest_copies(files) if dedupe else files.select("file_name", "landed_at", "body")
    # A generator's result is never merged into the steps above it, so each file is parsed once.
    parsed = first.select(
        "file_name", "landed_at", "body",
        F.explode(F.array(F.from_xml(F.col("body"), FILE_SCHEMA, _XML_OPTIONS))).alias("x"),
    )
    one_root = F.regexp_replace("body", _NO_MARKUP, "$1").rlike(_ONE_ROOT)
    waybills = F.col("x.waybill")
    reason = (
        F.when(F.col("body").rlike(r"(?U)^\s*$"), "empty")
        .when(F.col("x._corrupt_record").isNotNull() | F.col("x").isNull() | ~one_root, "malformed")
        .when(waybills.isNull() | (F.size(waybills) == 0), "incomplete")
        .when(~F.forall(waybills, _complete), "incomplete")
    )
    classified = parsed.withColumn("reason", reason)
    quarantine = classified.where(F.col("reason").isNotNull()).select("file_name", "landed_at", "reason")
    shifts = (
        classified.where(F.col("reason").isNull())
        .select("file_name", "landed_at", F.explode(waybills).alias("w"))
        .select(
            "file_name",
            "landed_at",
            F.regexp_replace("file_name", r"\.xml$", "").alias("waybill_num"),
            parse_timestamp_ntz(F.col("w._issuedt"), WAYBILL_TIME_FORMAT).alias("issue_dt"),
            F.col("w.car").alias("car_plate_num"),
            parse_timestamp_ntz(F.col("w.period.start"), WAYBILL_TIME_FORMAT).alias("work_start_dt"),
            parse_timestamp_ntz(F.col("w.period.stop"), WAYBILL_TIME_FORMAT).alias("work_end_dt"),
            personnel_number(F.col("w.driver.license")).alias("driver_pers_num"),
            F.col("w.driver.license").alias("license_raw"),
            F.col("w.driver.validto").alias("validto_raw"),
        )
    )
    return WaybillBatch(shifts=shifts, quarantine=quarantine)
