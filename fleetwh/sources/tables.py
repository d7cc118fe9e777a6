"""Declared schemas and readers of the raw inputs.

Sources are never schema-inferred: a card number read as a number would lose
its leading zeros, and a type guessed from one batch can change in the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _TS, _D = T.StringType(), T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    # Car register snapshot: several versions per plate.
    "car_pool": _schema(
        ("plate_num", _S), ("model", _S), ("revision_dt", _D), ("register_dt", _D),
        ("finished_flg", _S), ("update_dt", _TS),
    ),
    # Driver register snapshot: several versions per licence.
    "drivers": _schema(
        ("driver_license", _S), ("first_name", _S), ("last_name", _S), ("middle_name", _S),
        ("driver_valid_to", _D), ("card_num", _S), ("birth_dt", _D), ("update_dt", _TS),
    ),
    # Orders.
    "rides": _schema(
        ("ride_id", T.LongType()), ("dt", _TS), ("client_phone", _S), ("card_num", _S),
        ("point_from", _S), ("point_to", _S), ("distance", T.DecimalType(9, 2)),
        ("price", T.DecimalType(12, 2)),
    ),
    # Car status events, in the order they reached the source.
    "movement": _schema(
        ("movement_id", T.LongType()), ("ride", T.LongType()), ("car_plate_num", _S),
        ("event", _S), ("dt", _TS),
    ),
    # One row per landed XML waybill file.
    "waybill_files": _schema(("file_name", _S), ("landed_at", _TS), ("body", _S)),
    # One row per line of a landed tab-separated payment file.
    "payment_lines": _schema(
        ("file_name", _S), ("folder", _S), ("line_no", T.IntegerType()), ("line", _S),
        ("landed_at", _TS),
    ),
}


def read_source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` stored as ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_landed_files(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Read a landing folder whole-file: ``file_name, folder, landed_at, body``.

    ``folder`` is the name of the directory holding the file and ``landed_at``
    its modification time as wall-clock time, so landed files and the
    ``waybill_files`` table share one shape and one parser.
    """
    raw = (
        spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true").text(path, wholetext=True)
    )
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)/[^/]+$", 1).alias("folder"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("value").alias("body"),
    )


def split_lines(files: DataFrame) -> DataFrame:
    """Turn whole files into ``payment_lines`` rows: one row per line, numbered from 1.

    A final newline ends the last line rather than opening an empty one;
    carriage returns stay on their lines for the parser to check.
    """
    body = F.regexp_replace("body", r"\n$", "")
    return files.select(
        "file_name", "folder", "landed_at",
        F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"),
    ).select(
        "file_name", "folder", (F.col("pos") + 1).cast("int").alias("line_no"), "line", "landed_at",
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Read an operational table over JDBC, in parallel ranges of ``partition_column``.

    Timestamps without zone stay wall-clock (``preferTimestampNTZ``); filters on
    the result, such as a load watermark, are pushed into the database query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("preferTimestampNTZ", "true")
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
