"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwh.operators.lineage import materialize


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    What follows starts from the written rows: an executor lost later costs a
    re-read, several branches share one computation, and Spark knows the
    table's real size when it picks a join.
    """
    return materialize(df)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only ``id, text`` of the documents that have an id."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
