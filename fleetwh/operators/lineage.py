"""Cutting lineage at shared intermediate results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from fleetwh.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and continue from there.

    Used where one intermediate result feeds several branches (a window, its
    per-bucket summary and the join between them): each branch then reads
    the columns it needs instead of recomputing the whole upstream plan, and a
    lost executor costs a re-read, not a recomputation. Columns take less disk
    than checkpointed rows do.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
