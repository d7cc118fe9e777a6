"""Skew-safe operators against brute-force Python on small random tables with odd rows."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetwh.functions.time import hour_index
from fleetwh.operators import (
    asof_join,
    interval_lookup,
    materialize,
    next_in_key,
    number_rows,
    ordinal_in_key,
    running_totals_in_key,
)
from fleetwh.operators.temporal import count_overlaps
from fleetwh.session import checkpoint_root

T0 = dt.datetime(2024, 1, 1)


def random_rows(n, keys=("a", "b", None), seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        k = rnd.choice(keys)
        t = T0 + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 3)) if rnd.random() > 0.1 else None
        rows.append((i, k, t, rnd.randrange(0, 5)))
    return rows


SCHEMA = "id long, k string, t timestamp_ntz, v long"


def test_number_rows_is_gapless_and_ordered(spark):
    rows = random_rows(300) + [(1000 + i, "a", None, 1) for i in range(5)]
    df = spark.createDataFrame(rows, SCHEMA)
    order = [F.col("t").asc_nulls_first(), F.col("id")]
    got = {r.id: r.n for r in number_rows(df, order, "n", start=10, partitions=7).collect()}
    expected = sorted(rows, key=lambda r: (r[2] is not None, r[2] or T0, r[0]))
    assert got == {r[0]: 11 + i for i, r in enumerate(expected)}


def test_ordinal_matches_a_plain_window(spark):
    df = spark.createDataFrame(random_rows(400), SCHEMA).where(F.col("t").isNotNull())
    order = [F.col("t"), F.col("id")]
    got = ordinal_in_key(df, ["k"], order, hour_index(F.col("t")), "n").select("id", "n")
    want = df.select("id", F.row_number().over(Window.partitionBy("k").orderBy(*order)).alias("n"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_next_in_key_matches_lead(spark):
    df = spark.createDataFrame(random_rows(400), SCHEMA).where(F.col("t").isNotNull())
    order = [F.col("t"), F.col("id")]
    got = next_in_key(df, ["k"], order, hour_index(F.col("t")), {"nt": "t", "nid": "id"}).select("id", "nt", "nid")
    w = Window.partitionBy("k").orderBy(*order)
    want = df.select("id", F.lead("t").over(w).alias("nt"), F.lead("id").over(w).alias("nid"))
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("untimed", [None, 1 << 40])
def test_running_totals_match_a_range_window(spark, untimed):
    df = spark.createDataFrame(random_rows(400), SCHEMA)
    bucket = hour_index(F.col("t")) if untimed is None else F.coalesce(hour_index(F.col("t")), F.lit(untimed) + F.col("id") % 5)
    got = running_totals_in_key(df, ["k"], "t", bucket, {"s": F.col("v")}, {"s": "bigint"})
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_last()).rangeBetween(Window.unboundedPreceding, 0)
    want = df.select("id", F.sum("v").over(w).alias("s"))
    assert sorted(got.select("id", "s").collect()) == sorted(want.collect())


def test_asof_join_matches_brute_force(spark):
    rnd = random.Random(3)
    marks = [(k, T0 + dt.timedelta(hours=rnd.randrange(0, 100)), i) for i, k in
             enumerate(rnd.choice(["a", "b", None]) for _ in range(60))]
    points = [(i, rnd.choice(["a", "b", None, "c"]), T0 + dt.timedelta(hours=rnd.randrange(-5, 110))) for i in range(80)]
    points.append((999, "a", None))
    m = spark.createDataFrame(marks, "mk string, mt timestamp_ntz, mid long")
    p = spark.createDataFrame(points, "pid long, pk string, pt timestamp_ntz")
    for strict in (False, True):
        got = asof_join(p, m, ["pk"], ["mk"], "pt", "mt", ["mid"], "x", strict=strict, mark_tie_order=[("mid", "asc")])
        got = {r.pid: (r.x.mid if r.x else None) for r in got.collect()}
        want = {}
        for pid, pk, pt in points:
            ok = [(mt, mid) for mk, mt, mid in marks if mk == pk and pt is not None and (mt < pt if strict else mt <= pt)]
            want[pid] = max(ok)[1] if ok else None
        assert got == want


def test_interval_lookup_matches_brute_force(spark):
    rnd = random.Random(5)
    shifts = []
    for i in range(60):
        s = T0 + dt.timedelta(minutes=30 * rnd.randrange(0, 100))
        e = s + dt.timedelta(minutes=30 * rnd.randrange(-2, 60))
        shifts.append((f"w{i:02d}", rnd.choice(["a", "b"]), s, e))
    points = [(i, rnd.choice(["a", "b", "c"]), T0 + dt.timedelta(minutes=15 * rnd.randrange(0, 300))) for i in range(300)]
    points += [(1000 + i, s[1], s[3]) for i, s in enumerate(shifts)]  # exactly at an end
    out = interval_lookup(
        spark.createDataFrame(points, "pid long, key string, t timestamp_ntz"),
        spark.createDataFrame(shifts, "wid string, key string, s timestamp_ntz, e timestamp_ntz"),
        "key", "key", "t", "s", "e", ["wid"], ["wid"], "hit",
    )
    got = {r.pid: (r.hit.wid if r.hit else None) for r in out.collect()}
    want = {}
    for pid, key, t in points:
        cover = sorted((s, w) for w, k, s, e in shifts if k == key and s <= t <= e)
        want[pid] = cover[0][1] if cover else None
    assert got == want


def test_count_overlaps_matches_pairwise_count(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(50):
        s = T0 + dt.timedelta(minutes=10 * rnd.randrange(0, 300))
        rows.append((f"w{i}", rnd.choice(["a", "b"]), s, s + dt.timedelta(minutes=10 * rnd.randrange(-2, 40))))
    df = spark.createDataFrame(rows, "wid string, key string, s timestamp_ntz, e timestamp_ntz")
    got = {r.wid: r.n for r in count_overlaps(df, "wid", "key", "s", "e", "n").collect()}
    valid = [r for r in rows if r[3] >= r[2]]
    want = {
        w: sum(1 for w2, k2, s2, e2 in valid if w2 != w and k2 == k and s2 <= e and e2 >= s)
        for w, k, s, e in valid
    }
    assert got == want


def test_kept_rows_take_little_disk(spark):
    def size(folder):
        return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)

    folder = checkpoint_root(spark).removeprefix("file:")
    before = size(folder)
    rows = materialize(spark.range(200_000, numPartitions=2).selectExpr("id", "concat('the same long text for group ', id % 10) as text"))
    assert rows.where("text = 'the same long text for group 3'").count() == 20_000
    assert size(folder) - before < 200_000 * 8
