"""Drawing documents that resemble a target text collection.

Words (or short runs of them) are hashed into buckets. A bucket that is more
common in the target than in the corpus adds to the weight of every document
with features in it, and documents are drawn without replacement, likelier the
higher their weight.

The frequent head of the vocabulary is looked up: its words in a table of CRC
states, its pairs in a table of buckets. All rarer features are hashed where
they occur. Both give the same buckets, so totals and weights are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwh.llm.tables import id_and_text, read_table, settle
from fleetwh.operators.numbering import number_rows

#: A feature is frequent if it makes up at least one in so many. There can be no more such words, nor more such
#: pairs, and longer ones than so many bytes are left to the tail: a few megabytes to broadcast.
HEAD_FEATURES, HEAD_BYTES = 32_768, 64
#: A task sends its counts on when it holds so many different features.
COUNTED_AT_ONCE = 200_000

_WORD_BYTES = b"abcdefghijklmnopqrstuvwxyz0123456789"
# Lower-cases A-Z, keeps letters, digits and everything beyond ASCII, and makes a space of the rest.
_TO_WORDS = bytes(
    b if b >= 0x80 or b in _WORD_BYTES else b + 32 if chr(b).isupper() else 32 for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: runs of ASCII letters and digits, lower-cased, and of other characters beyond ASCII."""
    return (text or b"").translate(_TO_WORDS).split()


class WordStates(dict):
    """The CRC of each frequent word; a longer run continues from it. Other words are hashed directly."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


@dataclass
class PairBuckets(dict):
    """The bucket of each frequent pair of words; other pairs continue from their first word's state."""

    states: WordStates
    buckets: int

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(b" " + pair[1], self.states[pair[0]]) % self.buckets


@dataclass
class Vocabulary:
    """Gives every run of 1 to ``max_words`` words its bucket."""

    states: WordStates
    pairs: PairBuckets
    max_words: int

    def buckets_of(self, words: list[bytes]) -> np.ndarray:
        """The buckets of all features of a text, repeats included."""
        size = self.pairs.buckets
        found = [np.fromiter(map(self.states.__getitem__, words), np.int64, len(words)) % size]
        if self.max_words > 1 and len(words) > 1:
            found.append(np.fromiter(map(self.pairs.__getitem__, pairwise(words)), np.int64, len(words) - 1))
        for n in range(3, min(self.max_words, len(words)) + 1):
            runs = (crc32(b" " + b" ".join(words[i + 1 : i + n]), self.states[words[i]]) for i in range(len(words) - n + 1))
            found.append(np.fromiter(runs, np.int64, len(words) - n + 1) % size)
        return np.concatenate(found)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return id_and_text(docs, id_col, text_col).select("id", F.col("text").cast("binary").alias("text"))


def _most_frequent(texts: DataFrame, words: int) -> list[bytes]:
    """The runs of so many words that make up at least one in ``HEAD_FEATURES``, counted over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def so_far() -> pa.RecordBatch:
            short = [(f, n) for f, n in counts.items() if len(f) <= HEAD_BYTES]
            counts.clear()
            return pa.RecordBatch.from_pydict(
                {"feature": pa.array([f for f, _ in short], pa.binary()), "n": pa.array([n for _, n in short], pa.int64())}
            )

        for batch in batches:
            for text in batch.column("text"):
                found = words_of(text.as_py())
                counts.update(found if words == 1 else map(b" ".join, pairwise(found)))
                if len(counts) > COUNTED_AT_ONCE:
                    yield so_far()
        yield so_far()

    counted = texts.select("text").mapInArrow(count, "feature binary, n long")
    totals = settle(counted.groupBy("feature").agg(F.sum("n").alias("n")))
    every = totals.agg(F.sum("n")).first()[0] or 0
    return [bytes(r.feature) for r in totals.where(F.col("n") * HEAD_FEATURES >= every).select("feature").collect()]


def learn_vocabulary(texts: DataFrame, max_words: int, buckets: int) -> Vocabulary:
    """Tables of the frequent words and, if runs may be longer, of the frequent pairs in ``id, text`` rows."""
    states = WordStates((w, crc32(w)) for w in _most_frequent(texts, 1))
    pairs = PairBuckets(states, buckets)
    if max_words > 1:
        pairs.update((tuple(p.split(b" ")), crc32(p) % buckets) for p in _most_frequent(texts, 2))
    return Vocabulary(states, pairs, max_words)


def bucket_totals(texts: DataFrame, vocabulary) -> np.ndarray:
    """How many features of all texts fall into each bucket. ``vocabulary`` is a broadcast one."""
    size = vocabulary.value.pairs.buckets

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                counts += np.bincount(vocabulary.value.buckets_of(words_of(text.as_py())), minlength=size)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])

    totals = np.zeros(size, np.int64)
    for row in texts.select("text").mapInArrow(total, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier a bucket is in the target, rounded down, each bucket counted once more than seen."""
    in_corpus, in_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array(
        [math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target))) for s, t in zip(corpus.tolist(), target.tolist())],
        np.int64,
    )


def document_weights(texts: DataFrame, vocabulary, gains: np.ndarray) -> DataFrame:
    """``id, n_words, n_features, weight`` of each text: the sum of its features' gains, 0 without any."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((3, batch.num_rows), np.int64)
            for i, text in enumerate(batch.column("text")):
                words = words_of(text.as_py())
                found = vocabulary.value.buckets_of(words)
                rows[:, i] = len(words), len(found), gains[found].sum()
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *map(pa.array, rows)], ["id", "n_words", "n_features", "weight"]
            )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    max_words: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
) -> DataFrame:
    """``<id_col>, n_features, weight, score, rank``: which documents to take so that they resemble ``target``.

    ``percent`` of the documents with at least ``least_words`` words are drawn;
    their ``rank`` counts from 1, all others have none. A document's score is its
    weight plus Gumbel noise that depends on seed and id alone, so taking the
    highest scores draws without replacement in proportion to the exponential of
    the weights (in thousandths), and a rerun draws the same. Ties go to the smaller id.

    Null and empty texts have no features and weight 0. Rows without an id are
    left out; repeated rows are documents of their own. An empty target or corpus is allowed.
    """
    texts = _texts(docs, id_col, text_col)
    wanted = target.select(F.lit(0).alias("id"), F.col(target_text_col).cast("binary").alias("text"))
    vocabulary = docs.sparkSession.sparkContext.broadcast(learn_vocabulary(texts, max_words, buckets))
    gains = bucket_gains(bucket_totals(texts, vocabulary), bucket_totals(wanted, vocabulary))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 2.0**32)))
    scored = settle(document_weights(texts, vocabulary, gains).withColumn("score", F.col("weight") + noise))
    long_enough = F.col("n_words") >= least_words
    drawn = scored.where(long_enough).count() * percent // 100
    ranked = number_rows(scored.where(long_enough), [F.desc("score"), F.col("id")], "rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return ranked.withColumn("rank", rank).unionByName(
        scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    ).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Tenth of the ``documents`` table whose words resemble the ``benchmark`` texts most, drawn with noise."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
