"""Approximate nearest neighbours with a navigable small-world graph per shard.

The vectors are dealt into shards of bounded size. Each shard gets a hierarchy
of neighbour graphs, stored as flat arrays in one row of an index table.
Blocks of queries walk every shard's graph, and the shards' best are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwh.llm.tables import read_table, settle

#: Vectors in a shard, queries that meet a shard in one task, and queries that walk a graph together.
SHARD_VECTORS, BLOCK_QUERIES, TOGETHER = 8192, 8192, 256
#: Each level up keeps one in this many vectors, until no more than this many are left twice over.
THINNING = 24
#: Nearest vectors considered as links, links chosen, and links stored including those chosen from the other end.
CONSIDERED, CHOSEN, STORED = 48, 16, 40
#: Width of the search, and vectors whose links are followed in one step.
BEAM, STEP = 160, 6


def _links(vectors: np.ndarray) -> np.ndarray:
    """For each vector up to ``STORED`` others, padded with -1: near ones that don't stand behind nearer ones."""
    size = len(vectors)
    considered = min(CONSIDERED, size - 1)
    if considered < 1:
        return np.full((size, STORED), -1, np.int32)
    ends: list[np.ndarray] = []
    for at in range(0, size, TOGETHER):
        own = np.arange(at, min(at + TOGETHER, size))
        near = vectors[own] @ vectors.T
        near[np.arange(len(own)), own] = -np.inf
        found = np.argpartition(-near, considered - 1, axis=1)[:, :considered]
        near = np.take_along_axis(near, found, 1)
        order = np.argsort(-near, axis=1)
        found, near = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
        among = vectors[found] @ vectors[found].transpose(0, 2, 1)
        keep = np.zeros(found.shape, bool)
        for j in range(considered):
            behind = (keep[:, :j] & (among[:, j, :j] >= near[:, j, None])).any(axis=1)
            keep[:, j] = ~behind & (keep.sum(axis=1) < CHOSEN)
        row, column = np.nonzero(keep)
        ends.append(np.stack([own[row], found[row, column], column]))
    a, b, rank = np.concatenate(ends, axis=1)
    # A link serves both ends; each end stores the nearest first, its own choices before those of others.
    source, target = np.concatenate([a, b]), np.concatenate([b, a])
    order = np.lexsort((np.concatenate([rank, rank + CONSIDERED]), source))
    source, target = source[order], target[order]
    place = np.arange(len(source)) - np.searchsorted(source, source)
    links = np.full((size, STORED), -1, np.int32)
    fits = place < STORED
    links[source[fits], place[fits]] = target[fits]
    return links


def _same_length(vectors: np.ndarray) -> np.ndarray:
    """Append a component that gives all vectors the longest one's length, so that inner products rank as distances do."""
    squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(squares.max() - squares)]).astype(np.float32)


class ShardGraph:
    """Distinct vectors in an order where each level of the hierarchy is a prefix, and links per level."""

    def __init__(self, vectors: np.ndarray, levels: list[np.ndarray]):
        self.vectors, self.levels = vectors, levels

    @classmethod
    def build(cls, vectors: np.ndarray) -> ShardGraph:
        """``vectors`` are distinct and in random order."""
        even, sizes = _same_length(vectors), [len(vectors)]
        while sizes[-1] > 2 * THINNING:
            sizes.append(sizes[-1] // THINNING)
        return cls(vectors, [_links(even[:n]) for n in sizes])

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """For each query the indices of about ``beam`` vectors with large inner products, padded with -1."""
        top = np.arange(min(len(self.levels[-1]), beam))
        found = np.tile(top, (len(queries), 1))
        for links in reversed(self.levels):
            found = self._walk(queries, found, links, beam)
        return found

    def _walk(self, queries: np.ndarray, start: np.ndarray, links: np.ndarray, beam: int) -> np.ndarray:
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(links) + 1), bool)  # the last column stands for -1
        seen[:, -1] = True
        score = lambda at: np.where(at < 0, -np.inf, np.einsum("qnd,qd->qn", self.vectors[at], queries))
        best = np.full((len(queries), beam), -1)
        best[:, : start.shape[1]] = start
        near = score(best)
        seen[rows, best] = True
        done = best < 0
        while not done.all():
            pick = np.argsort(np.where(done, np.inf, -near), axis=1)[:, :STEP]
            fresh = np.take_along_axis(~done, pick, 1)
            np.put_along_axis(done, pick, True, 1)
            new = np.where(fresh[..., None], links[np.take_along_axis(best, pick, 1)], -1).reshape(len(queries), -1)
            new.sort(axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[rows, new]] = -1
            seen[rows, new] = True
            both, scores = np.concatenate([best, new], 1), np.concatenate([near, score(new)], 1)
            waiting = np.concatenate([done, new < 0], 1)
            keep = np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
            best, near, done = (np.take_along_axis(x, keep, 1) for x in (both, scores, waiting))
        return best


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _build_index(vectors: pa.Table) -> pa.Table:
    """One row for a shard: ids by distinct vector, the vectors and the links of every level, all flat."""
    ids = vectors.column("id").to_numpy()
    order = np.argsort(ids)
    distinct, owner = np.unique(_matrix(vectors.column("vector"), len(ids))[order], axis=0, return_inverse=True)
    shuffled = np.random.default_rng(0).permutation(len(distinct))
    graph = ShardGraph.build(distinct[shuffled])
    owner = np.argsort(shuffled)[owner.ravel()]
    by_owner = np.argsort(owner, kind="stable")
    columns = {
        "shard": np.int32(vectors.column("shard")[0].as_py()),
        "ids": ids[order][by_owner],
        "copies": np.bincount(owner).astype(np.int32),
        "vectors": graph.vectors.ravel(),
        "level_sizes": np.array([len(x) for x in graph.levels], np.int32),
        "links": np.concatenate([x.ravel() for x in graph.levels]),
    }
    return pa.table({k: pa.array([v]) for k, v in columns.items()})


def _search_index(count: int):
    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[np.ndarray] = []
        if index.num_rows and queries.num_rows:
            ids, copies, flat, sizes, links = (
                index.column(c)[0].values.to_numpy() for c in ("ids", "copies", "vectors", "level_sizes", "links")
            )
            levels = [x.reshape(-1, STORED) for x in np.split(links, np.cumsum(sizes * STORED)[:-1])]
            graph = ShardGraph(flat.reshape(len(copies), -1), levels)
            begins = np.cumsum(copies) - copies
            query_ids, wanted = queries.column("id").to_numpy(), _matrix(queries.column("vector"), queries.num_rows)
            for at in range(0, len(wanted), TOGETHER):
                part = wanted[at : at + TOGETHER]
                found = graph.search(part, max(BEAM, 2 * count))
                # Copies of a vector tie, so of each found vector the first ids are enough; one may be the query's own.
                nth = np.arange(count + 1)
                row, column, copy = np.nonzero((found >= 0)[..., None] & (nth < copies[found][..., None]))
                own, hit = query_ids[at : at + TOGETHER][row], found[row, column]
                scores = np.einsum("qnd,qd->qn", graph.vectors[found].astype(np.float64), part.astype(np.float64))
                out.append(np.rec.fromarrays([own, ids[begins[hit] + copy], scores[row, column]], names="q,v,s"))
        hits = np.concatenate(out) if out else np.empty(0, [("q", "i8"), ("v", "i8"), ("s", "f8")])
        hits = hits[hits["q"] != hits["v"]]
        hits = hits[np.lexsort((hits["v"], -hits["s"], hits["q"]))]
        place = np.arange(len(hits)) - np.searchsorted(hits["q"], hits["q"])
        hits = hits[place < count]
        return pa.table({"query_id": hits["q"], "vec_id": hits["v"], "score": hits["s"]})

    return search


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, count: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` vectors found nearest to each query, nearest first.

    Nearness is the inner product in double precision, ties go to the smaller
    id, and a query doesn't find the row with its own id. Every vector is
    indexed, except those that cannot be compared: null or zero ones, those
    with null or non-finite components, and those of another than the most
    common dimension. Fewer candidates than ``count`` give fewer rows.
    """
    x = F.col("vector")
    sound = lambda df: (
        df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<float>").alias("vector"))
        .where("id is not null and vector is not null")
        .where(F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0))
    )
    # One row per dimension that occurs.
    sizes = sound(vectors).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimension, rows = sizes or (0, 0)
    shards = max(1, math.ceil(rows / SHARD_VECTORS))
    deal = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    fitting = sound(vectors).where(F.size(x) == dimension).withColumn("shard", deal("id", shards))
    index = settle(
        fitting.repartition(shards, "shard").groupBy("shard").applyInArrow(
            _build_index,
            "shard int, ids array<long>, copies array<int>, vectors array<float>, level_sizes array<int>, links array<int>",
        )
    )
    asked = settle(sound(queries).where(F.size(x) == dimension))
    blocks = max(1, math.ceil(asked.count() / BLOCK_QUERIES))
    # The query set meets every shard, in blocks: one task holds one shard and one block.
    tasks = shards * blocks
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    by_task = lambda df: df.repartition(tasks, "shard", "block").groupBy("shard", "block")
    found = (
        by_task(index.withColumn("block", every(blocks)))
        .cogroup(by_task(asked.withColumn("block", deal("id", blocks)).withColumn("shard", every(shards))))
        .applyInArrow(_search_index(count), "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth row of ``embeddings``."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
