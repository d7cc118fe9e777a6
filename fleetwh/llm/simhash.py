"""Near-duplicate documents by SimHash fingerprints.

Every document gets a 64-bit fingerprint of its word shingles. Fingerprints
that differ in few bits are linked, and linked documents form components. The
comparison is exact: tiles of fingerprints are compared with numpy's exclusive
or and bit counts, and a pair of tiles is skipped when the population counts
alone rule a link out.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwh.llm.components import connected_components
from fleetwh.llm.tables import id_and_text, read_table, settle

TILE_ROWS = 1024
#: Hashes whose bits are counted at once, so that a text of any length needs little memory.
COUNT_AT_ONCE = 1 << 16
#: Population counts are taken of each 16-bit quarter; a count (0 to 16) has five bits in a cell number.
QUARTERS, CELL_BASE = 4, 32


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of a UTF-8 text.

    A-Z are lower-cased, words are what ASCII white space separates, and every
    shingle counts as often as it occurs. A text of fewer words is one shingle;
    one without words (or null) has fingerprint 0. A bit is set when it is set
    in more than half of the shingles' XXH64 values (seed 42).
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = zip(*(itertools.islice(words, i, None) for i in range(size)))
    ones, total = np.zeros(64, np.int64), len(words) - size + 1
    while len(part := [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in itertools.islice(shingles, COUNT_AT_ONCE)]):
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """``fingerprint`` of a string column."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text.cast("binary"))


def _cell() -> Column:
    """The population counts of a fingerprint's quarters, as one number."""
    counts = [F.bit_count(F.shiftrightunsigned("fp", 16 * q).bitwiseAND(F.lit(0xFFFF))) for q in range(QUARTERS)]
    return sum((c * CELL_BASE**q for q, c in enumerate(counts)), F.lit(0))


def _steps(radius: int) -> list[int]:
    """Cell differences that fingerprints within ``radius`` bits can have, one of each mirrored two.

    Each differing bit changes one quarter's count by one, so counts that
    differ by more than the radius in sum rule a link out.
    """
    moves = itertools.product(range(-radius, radius + 1), repeat=QUARTERS)
    steps = (sum(d * CELL_BASE**q for q, d in enumerate(m)) for m in moves if sum(map(abs, m)) <= radius)
    return sorted(s for s in steps if s >= 0)


def _compare(radius: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("items"), batch.column("other_items")
            (lf, lid), (rf, rid) = (
                [side.values.field(k).to_numpy(zero_copy_only=False) for k in ("fp", "id")] for side in (left, right)
            )
            lo, ro = left.offsets.to_numpy(), right.offsets.to_numpy()
            ends = []
            for i in range(batch.num_rows):
                a, b = slice(lo[i], lo[i + 1]), slice(ro[i], ro[i + 1])
                near = np.bitwise_count((lf[a, None] ^ rf[None, b]).view(np.uint64)) <= radius
                x, y = np.nonzero(near)
                x, y = lid[a][x], rid[b][y]
                ends.append((x[x != y], y[x != y]))
            if ends:
                x, y = (np.concatenate(side) for side in zip(*ends))
                yield pa.RecordBatch.from_arrays([pa.array(x), pa.array(y)], ["a", "b"])

    return compare


def near_fingerprints(prints: DataFrame, radius: int = 2) -> DataFrame:
    """All pairs ``a, b`` of ids whose fingerprints differ in 1 to ``radius`` bits.

    ``prints`` has distinct longs ``fp`` with an ``id`` each. Fingerprints are
    gathered by population counts into tiles of about ``TILE_ROWS``, and only
    tiles whose counts allow a link meet. At most 64^radius partners of a
    fingerprint exist, so groups of copies do not square the result.
    """
    prints = prints.select("fp", "id", _cell().alias("cell"))
    # 17 counts in each of 4 quarters: never more than 83,521 cells, however many documents there are.
    cells = prints.groupBy("cell").agg(F.ceil(F.count("*") / TILE_ROWS).alias("tiles"))
    tiles = settle(
        prints.join(F.broadcast(cells), "cell")
        .groupBy("cell", F.pmod(F.xxhash64("fp"), "tiles").alias("tile"))
        .agg(F.collect_list(F.struct("fp", "id")).alias("items"))
    )
    sizes = tiles.groupBy(F.col("cell").alias("other")).agg((F.max("tile") + 1).alias("tiles"))
    step = F.explode(F.array(*map(F.lit, _steps(radius))))
    wanted = (
        tiles.withColumn("step", step)
        .withColumn("other", F.col("cell") + F.col("step"))
        .join(F.broadcast(sizes), "other")
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
        .where("step > 0 or other_tile >= tile")
        .select("other", "other_tile", "items")
    )
    others = tiles.select(F.col("cell").alias("other"), F.col("tile").alias("other_tile"), F.col("items").alias("other_items"))
    return wanted.join(others, ["other", "other_tile"]).select("items", "other_items").mapInArrow(_compare(radius), "a long, b long")


def simhash_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Fingerprint and component of every document: ``<id_col>, fingerprint, component_id``.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest id reachable over links. Ids are
    unique longs; a row without one is left out. Null, empty and blank texts
    have fingerprint 0 and are linked like any other. An empty table gives an
    empty result; other columns are not read.
    """
    texts = id_and_text(docs, id_col, text_col)
    marked = settle(texts.select("id", fingerprint_column(F.col("text"), shingle_words).alias("fp")))
    # Copies share a fingerprint: one row, with the smallest id, stands for all of them.
    prints = settle(marked.groupBy("fp").agg(F.min("id").alias("id")))
    classes = connected_components(near_fingerprints(prints, radius))
    labels = prints.join(classes, prints.id == classes.node, "left").select(
        "fp", F.coalesce("component", "id").alias("component_id")
    )
    return marked.join(labels, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints and near-duplicate components of the ``documents`` table."""
    return simhash_components(read_table(spark, folder, "documents"))
