"""Point-in-time (as-of) joins and interval lookups.

Both avoid comparing every point with every row of its key, which is
quadratic for a busy key: the as-of join sorts points and marks together per
(key, time bucket), and the interval lookup joins on (key, hour) after
listing the hours each interval covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwh.functions.time import day_index, hour_index
from fleetwh.operators.keys import encode_keys
from fleetwh.operators.ordered import running_totals_in_key

_EPOCH_NTZ = "1970-01-01 00:00:00"
# Each sort direction and its reverse, used to find the last row of a group as a top-1.
_REVERSED = {
    "asc": "desc", "desc": "asc",
    "asc_nulls_first": "desc_nulls_last", "desc_nulls_last": "asc_nulls_first",
    "asc_nulls_last": "desc_nulls_first", "desc_nulls_first": "asc_nulls_last",
}


def asof_join(
    points: DataFrame,
    marks: DataFrame,
    point_keys: list[str],
    mark_keys: list[str],
    point_time: str,
    mark_time: str,
    payload: list[str],
    name: str,
    strict: bool = False,
    mark_tie_order: list[tuple[str, str]] | None = None,
    bucket=day_index,
) -> DataFrame:
    """Attach to each point the latest mark of its key at or before its time.

    ``name`` becomes a struct of the mark's ``payload`` columns, NULL when no
    mark qualifies. ``strict`` requires the mark to be strictly earlier. Among
    marks at one time the last in ``mark_tie_order`` wins: pairs of a mark
    column and a Column sort method, such as ``("end_dt", "asc")`` or
    ``("model_name", "desc_nulls_last")``. NULL keys match NULL keys; a NULL
    point time matches nothing.
    """
    point_cols = points.columns
    p = points.select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(point_keys)],
        F.col(point_time).alias("_t"),
        F.lit(0 if strict else 1).alias("_kind"),
        F.struct(*point_cols).alias("_point"),
        F.lit(None).cast(marks.select(F.struct(*payload)).schema[0].dataType).alias("_mark"),
    )
    ties = mark_tie_order or []
    m = marks.select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(mark_keys)],
        F.col(mark_time).alias("_t"),
        F.lit(1 if strict else 0).alias("_kind"),
        F.lit(None).cast(p.schema["_point"].dataType).alias("_point"),
        F.struct(*payload).alias("_mark"),
        *[F.col(c).alias(f"_tie{i}") for i, (c, _) in enumerate(ties)],
    ).where(F.col("_t").isNotNull())
    for i in range(len(ties)):
        p = p.withColumn(f"_tie{i}", F.lit(None).cast(m.schema[f"_tie{i}"].dataType))
    u, ks = encode_keys(p.unionByName(m), [f"_key{i}" for i in range(len(point_keys))])
    u = u.withColumn("_bk", bucket(F.col("_t")))
    tie_cols = [f"_tie{i}" for i in range(len(ties))]
    order = [F.col("_t"), F.col("_kind"), *[getattr(F.col(c), d)() for c, (_, d) in zip(tie_cols, ties)]]
    w = Window.partitionBy(*ks, "_bk").orderBy(*order)
    u = u.withColumn("_here", F.last("_mark", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    # The last mark of each (key, bucket): a top-1 over marks only, limited map-side.
    reverse = [F.col("_t").desc(), *[getattr(F.col(c), _REVERSED[d])() for c, (_, d) in zip(tie_cols, ties)]]
    marks_only = u.where(F.col("_mark").isNotNull())
    tails = (
        marks_only.withColumn("_pos", F.row_number().over(Window.partitionBy(*ks, "_bk").orderBy(*reverse)))
        .where(F.col("_pos") == 1)
        .select(*ks, "_bk", F.col("_mark").alias("_tail"))
    )
    buckets = u.where(F.col("_point").isNotNull()).select(*ks, "_bk").distinct()
    carried = (
        buckets.join(tails, [*ks, "_bk"], "full")
        .select(
            *ks, "_bk",
            F.last("_tail", ignorenulls=True)
            .over(Window.partitionBy(*ks).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1))
            .alias("_carried"),
        )
    )
    matched = (
        u.where(F.col("_point").isNotNull() & F.col("_t").isNotNull())
        .join(carried, [*ks, "_bk"])
        .select("_point", F.coalesce("_here", "_carried").alias(name))
    )
    untimed = points.where(F.col(point_time).isNull()).select(
        F.struct(*point_cols).alias("_point"), F.lit(None).cast(m.schema["_mark"].dataType).alias(name)
    )
    return matched.unionByName(untimed).select("_point.*", name)


def winning_segments(
    intervals: DataFrame, key: str, start: str, end: str, tie_break: list[str], bucket=day_index
) -> DataFrame:
    """Cut overlapping intervals into the disjoint stretches each one wins.

    Where intervals of a key overlap, the one with the earliest ``start`` (then
    the smallest ``tie_break``) wins. Interval i therefore wins exactly the
    times after the latest ``end`` of the intervals ordered before it, up to its
    own end: ``[max(start_i, that end + 1 microsecond), end_i]``. Adds
    ``_seg_start`` and keeps only intervals that win something. The running
    maximum of earlier ends is taken per (key, bucket of start) with a carry
    from earlier buckets, so a key with a long history is not one task.
    An interval ending before it starts covers nothing and is dropped.
    """
    order = [F.col(start), *[F.col(c) for c in tie_break]]
    valid, ks = encode_keys(intervals.where(F.col(end) >= F.col(start)), [key])
    valid = valid.withColumn("_bk", bucket(F.col(start)))
    before_here = Window.partitionBy(*ks, "_bk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    valid = valid.withColumn("_max_here", F.max(end).over(before_here))
    per_bucket = valid.groupBy(*ks, "_bk").agg(F.max(end).alias("_bucket_max"))
    earlier = per_bucket.select(
        *ks, "_bk",
        F.max("_bucket_max").over(Window.partitionBy(*ks).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_max_before"),
    )
    latest_end = F.greatest(F.col("_max_here"), F.col("_max_before"))
    seg_start = F.when(
        latest_end.isNotNull() & (latest_end >= F.col(start)), F.timestamp_add("MICROSECOND", F.lit(1), latest_end)
    ).otherwise(F.col(start))
    return (
        valid.join(earlier, [*ks, "_bk"])
        .withColumn("_seg_start", seg_start)
        .where(F.col("_seg_start") <= F.col(end))
        .drop(*ks, "_bk", "_max_here", "_max_before")
    )


def interval_lookup(
    points: DataFrame,
    intervals: DataFrame,
    point_key: str,
    interval_key: str,
    point_time: str,
    start: str,
    end: str,
    tie_break: list[str],
    payload: list[str],
    name: str,
    point_hour: str | None = None,
    span_of: DataFrame | None = None,
) -> DataFrame:
    """Attach to each point the first interval of its key with ``start <= time <= end``.

    Bounds are inclusive; among covering intervals the earliest ``start`` wins,
    then the smallest ``tie_break``; ``name`` is a struct of its ``payload`` and
    NULL when none covers the point. The intervals are first cut into disjoint
    winning segments, which are listed once per hour they touch: being
    disjoint, a key lists at most the hours of its calendar span, however much
    its intervals overlap. Each point then meets at most one segment in an equi
    join on (key, hour), so no top-1 step follows the join. ``point_hour`` names a
    column with the ``hour_index`` of the points' time: points that are already
    partitioned by their key and this column are not shuffled again. ``span_of``
    may give rows that include the points' keys and times and are cheaper to read.
    """
    # Hours outside a key's points are not listed, so an interval with a mistyped, far-off end stays small.
    spans = (points if span_of is None else span_of).groupBy(F.col(point_key).alias(interval_key)).agg(
        F.min(point_time).alias("_from"), F.max(point_time).alias("_to")
    )
    segments = winning_segments(intervals, interval_key, start, end, tie_break).join(spans, interval_key)
    hours = segments.where((F.col("_seg_start") <= F.col("_to")) & (F.col("_from") <= F.col(end))).select(
        F.col(interval_key).alias("_ik"),
        F.col("_seg_start").alias("_s"),
        F.col(end).alias("_e"),
        F.struct(*payload).alias(name),
        F.explode(F.sequence(
            hour_index(F.greatest("_seg_start", "_from")), hour_index(F.least(F.col(end), F.col("_to")))
        )).alias("_hr"),
    )
    keyed = points.withColumn("_hr", F.col(point_hour) if point_hour else hour_index(F.col(point_time)))
    cond = (
        (keyed[point_key] == hours["_ik"])
        & (keyed["_hr"] == hours["_hr"])
        & (hours["_s"] <= keyed[point_time])
        & (keyed[point_time] <= hours["_e"])
    )
    return keyed.join(hours, cond, "left").select(*[keyed[c] for c in points.columns], hours[name])


def count_overlaps(intervals: DataFrame, interval_id: str, key: str, start: str, end: str, name: str) -> DataFrame:
    """For each interval, how many other intervals of its key share an instant with it.

    Closed intervals ``[start, end]`` (touching ends overlap); an interval ending
    before it starts overlaps nothing and gets no row. Counted without pairing
    intervals: others overlapping [s, e] = (starts <= e) - (ends < s) - itself,
    both running counts over one sorted pass of starts, ends and probes per
    (key, hour). Returns ``interval_id, name``.
    """
    valid = intervals.where(F.col(end) >= F.col(start))
    epoch = F.lit(_EPOCH_NTZ).cast("timestamp_ntz")
    s = F.timestamp_diff("MICROSECOND", epoch, F.col(start)) * 2
    e = F.timestamp_diff("MICROSECOND", epoch, F.col(end)) * 2 + 1
    null_id = F.lit(None).cast(intervals.schema[interval_id].dataType)

    def part(pos, a, b, ident, role):
        return valid.select(
            F.col(key).alias("_key"), pos.alias("_pos"), F.lit(a).alias("_a"), F.lit(b).alias("_b"),
            ident.alias("_id"), F.lit(role).alias("_role"),
        )

    u = (
        part(s, 1, 0, null_id, None)
        .unionByName(part(e, 0, 1, null_id, None))
        .unionByName(part(e, 0, 0, F.col(interval_id), "e"))
        .unionByName(part(s, 0, 0, F.col(interval_id), "s"))
    )
    totals = running_totals_in_key(
        u, ["_key"], "_pos", F.floor(F.col("_pos") / (2 * 3_600_000_000)),
        {"_starts": F.col("_a"), "_ends": F.col("_b")}, {"_starts": "bigint", "_ends": "bigint"},
    )
    probes = totals.where(F.col("_role").isNotNull())
    return probes.groupBy(F.col("_id").alias(interval_id)).agg(
        (
            F.max(F.when(F.col("_role") == "e", F.col("_starts")))
            - F.max(F.when(F.col("_role") == "s", F.col("_ends")))
            - 1
        ).alias(name)
    )

