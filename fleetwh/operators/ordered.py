"""Per-key ordered computations that survive a hot key.

A window partitioned by a key alone sends all rows of that key to one task;
one corporate client, one busy car or the group of rides without a driver can
hold a large share of a table. Each function here also splits a key by a
*bucket*: a column that never decreases along the window's order (an hour of
the ordering timestamp, a range of ids). The window then runs per
(key, bucket), and a small per-(key, bucket) table, at most one row per key and
bucket, carries what earlier buckets contribute. Keys are NULL-safe: NULL is
one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwh.operators.keys import encode_keys

_BK = "_bk"
_LAST_BUCKET = (1 << 63) - 1


def ordinal_in_key(df: DataFrame, keys: list[str], order: list[Column], bucket: Column, name: str) -> DataFrame:
    """``row_number()`` over (partition by keys order by order), as ``name`` (bigint)."""
    b, ks = encode_keys(df.withColumn(_BK, bucket), keys)
    w = Window.partitionBy(*ks, _BK).orderBy(*order)
    b = b.withColumn("_local", F.row_number().over(w))
    counts = b.groupBy(*ks, _BK).agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select(
        *ks, _BK,
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*ks).orderBy(_BK).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
    )
    return (
        b.join(before, [*ks, _BK])
        .withColumn(name, (F.col("_before") + F.col("_local")).cast("long"))
        .drop(*ks, _BK, "_local", "_before")
    )


def next_in_key(df: DataFrame, keys: list[str], order: list[Column], bucket: Column, values: dict[str, str]) -> DataFrame:
    """``lead(col)`` over (partition by keys order by order) for each ``out: col`` in ``values``.

    The first row of every (key, bucket) is a top-1 that Spark limits on the
    map side, so only one row per bucket and task is shuffled for it.
    """
    b, ks = encode_keys(df.withColumn(_BK, bucket), keys)
    w = Window.partitionBy(*ks, _BK).orderBy(*order)
    payload = F.struct(*[F.col(c).alias(out) for out, c in values.items()])
    firsts = (
        b.withColumn("_pos", F.row_number().over(w))
        .where(F.col("_pos") == 1)
        .select(*ks, _BK, payload.alias("_first"))
    )
    following = firsts.select(
        *ks, _BK, F.lead("_first").over(Window.partitionBy(*ks).orderBy(_BK)).alias("_next_bucket")
    )
    b = b.withColumn("_last_in_bucket", F.lead(F.lit(1)).over(w).isNull())
    for out, c in values.items():
        b = b.withColumn(f"_nx_{out}", F.lead(c).over(w))
    out = b.join(following, [*ks, _BK], "left")
    for name in values:
        out = out.withColumn(
            name, F.when(F.col("_last_in_bucket"), F.col("_next_bucket")[name]).otherwise(F.col(f"_nx_{name}"))
        )
    return out.drop(*ks, _BK, "_last_in_bucket", "_next_bucket", *[f"_nx_{n}" for n in values])


def _add_sums(prev: Column, here: Column) -> Column:
    # SUM ignores NULLs and is NULL only when every value is NULL.
    return F.when(prev.isNull() & here.isNull(), F.lit(None)).otherwise(
        F.coalesce(prev, F.lit(0)) + F.coalesce(here, F.lit(0))
    )


def running_totals_in_key(
    df: DataFrame, keys: list[str], order_col: str, bucket: Column, sums: dict[str, Column], types: dict[str, str]
) -> DataFrame:
    """Running sums in a RANGE frame: over rows of the key whose ``order_col`` is
    at most this row's, peers included; rows with a NULL ``order_col`` sort last
    and, being peers of each other, all see the key's grand totals. ``bucket`` may
    split these rows, too: each of their buckets gets its own copy of the totals.
    """
    base = df.withColumn(_BK, F.coalesce(bucket, F.lit(_LAST_BUCKET)))
    for name, expr in sums.items():
        base = base.withColumn(f"_v_{name}", expr)
    b, ks = encode_keys(base, keys)
    totals = b.groupBy(*ks, _BK).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums])
    earlier = Window.partitionBy(*ks).orderBy(_BK).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*ks, _BK, *[F.sum(f"_t_{n}").over(earlier).alias(f"_p_{n}") for n in sums])
    grand = totals.select(*ks, _BK, *[F.sum(f"_t_{n}").over(Window.partitionBy(*ks)).alias(f"_g_{n}") for n in sums])

    timed = b.where(F.col(order_col).isNotNull())
    w = Window.partitionBy(*ks, _BK).orderBy(order_col).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    for n in sums:
        timed = timed.withColumn(f"_i_{n}", F.sum(f"_v_{n}").over(w))
    timed = timed.join(before, [*ks, _BK])
    for n in sums:
        timed = timed.withColumn(n, _add_sums(F.col(f"_p_{n}"), F.col(f"_i_{n}")).cast(types[n]))
    untimed = b.where(F.col(order_col).isNull()).join(grand, [*ks, _BK])
    for n in sums:
        untimed = untimed.withColumn(n, F.col(f"_g_{n}").cast(types[n]))
    keep = [*df.columns, *sums]
    return timed.select(*keep).unionByName(untimed.select(*keep))
