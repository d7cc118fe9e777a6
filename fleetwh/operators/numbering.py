"""Gapless, repeatable numbering of a whole table in a given order.

``row_number()`` over an unpartitioned window runs in a single task. Instead
the rows are range-partitioned on the full sort key (the partitioner samples
the key, so partitions are balanced even when one leading value is hot),
sorted within partitions and tagged with their partition and position. That
tagging is written to the shared checkpoint folder, which fixes the
layout; a per-partition count (one row per partition) then gives each
partition its offset, broadcast back to every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwh.operators.lineage import materialize

_POSITION_BITS = 33  # monotonically_increasing_id puts the partition above bit 33


def number_rows(df: DataFrame, order: list[Column], name: str, start: int = 0, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start + 1, start + 2, ... following ``order``.

    ``order`` should make the order total (end it with a unique column) so a
    rerun gives every row the same number.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = materialize(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the window below is bounded by the partition count.
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), _POSITION_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.lit(start) + F.col("_offset") + local + 1).cast("long"))
        .drop("_part", "_pos", "_offset")
    )
