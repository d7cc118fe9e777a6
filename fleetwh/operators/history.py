"""Type 2 slowly changing dimensions: versions with ``start_dt``/``end_dt``.

A version ends exactly where the next version of its key starts; the last one
stays open until ``2222-12-31 23:59:59``. Versions tied on ``start_dt`` are
ordered by the caller's tie-break, so the earlier ones get zero length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwh.functions.time import hour_index, open_end
from fleetwh.operators.ordered import next_in_key


def close_versions(versions: DataFrame, key: str, order: list[Column], bucketed: bool = False) -> DataFrame:
    """Set ``end_dt`` to the next version's ``start_dt`` in ``order``, or the open end.

    ``bucketed`` splits each key by the hour of ``start_dt`` so a key with a
    very long history (one version per order of a corporate client) is not
    sorted in a single task.
    """
    if bucketed:
        closed = next_in_key(versions, [key], order, hour_index(F.col("start_dt")), {"_next_start": "start_dt"})
    else:
        w = Window.partitionBy(key).orderBy(*order)
        closed = versions.withColumn("_next_start", F.lead("start_dt").over(w))
    return closed.withColumn("end_dt", F.coalesce(F.col("_next_start"), open_end())).drop("_next_start")


def flag_closed(df: DataFrame) -> DataFrame:
    """``deleted_flag`` = 'N' for the open version, 'Y' once a version is closed."""
    return df.withColumn("deleted_flag", F.when(F.col("end_dt") == open_end(), F.lit("N")).otherwise(F.lit("Y")))


def reclose(
    existing: DataFrame,
    new_versions: DataFrame,
    key: str,
    order: list[Column],
    is_open: Column,
    refresh_flag: bool,
    bucketed: bool = False,
) -> DataFrame:
    """Append ``new_versions`` to a history and re-close only its open rows.

    Closed rows are kept as they are; the open rows are ranked again together
    with the new ones, so the work is proportional to the change rather than
    to the history.
    """
    columns = existing.columns
    kept = existing.where(~is_open)
    touched = existing.where(is_open).drop("end_dt").unionByName(new_versions.select(*[c for c in columns if c != "end_dt"]))
    reclosed = close_versions(touched, key, order, bucketed)
    if refresh_flag:
        reclosed = flag_closed(reclosed)
    return kept.unionByName(reclosed.select(*columns))
