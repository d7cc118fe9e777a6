"""Removal of passages that an earlier document already has.

Recompression gives every window of words an anchor, a symbol that is the same
wherever the window stands. Only anchors that several documents share can
belong to a repeated passage, so only the windows around those are named in
full and compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwh.llm.recompression import window_anchors, window_names
from fleetwh.llm.tables import read_table

#: Distinct words whose names a task keeps at a time; more are named again.
WORDS_KEPT = 300_000


class _WordNames(dict):
    """64-bit names of words, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        name = self[word] = xxhash.xxh64_intdigest(word)
        return name


class _Batch:
    """The windows of a batch of documents: where each starts and in which document."""

    def __init__(self, batch: pa.RecordBatch, names: _WordNames, window: int):
        self.ids = batch.column("id").to_numpy(zero_copy_only=False)
        texts = batch.column("text")
        parts = [np.fromiter(map(names.__getitem__, (t.as_py() or b"").split()), np.uint64) for t in texts]
        lengths = np.array([len(p) for p in parts], np.int64)
        self.names = np.concatenate([*parts, np.empty(0, np.uint64)])
        self.starts = np.cumsum(lengths) - lengths
        # Windows that lie in one document, by the position of their first word in the batch.
        self.doc = np.repeat(np.arange(len(parts), dtype=np.int32), np.maximum(lengths - window + 1, 0))
        before = np.cumsum(np.minimum(lengths, window - 1)) - np.minimum(lengths, window - 1)
        self.at = np.arange(len(self.doc)) + before[self.doc]


def _first_and_last(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the smallest and the largest id among the rows with its key."""
    order = np.lexsort((ids, keys))
    begins = np.ones(len(order), bool)
    begins[1:] = keys[order][1:] != keys[order][:-1]
    ends = np.roll(begins, -1)
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(begins) - 1
    return ids[order][begins][group], ids[order][ends][group]


def _columns(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], list(columns)
    )


def _anchor_rows(window: int) -> Callable:
    """``anchor, apart, id, shared``: the anchors of every document.

    Where documents of one batch share an anchor, only the first asks the
    others (``apart`` is 0); the rest know the answer and are dealt out by
    their own id, so an anchor of very many documents doesn't gather them.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = _WordNames()
        for batch in batches:
            b = _Batch(batch, names, window)
            anchors = window_anchors(b.names, window)[b.at].view(np.int64)
            new = np.ones(len(anchors), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (b.doc[1:] != b.doc[:-1])
            anchors, ids = anchors[new], b.ids[b.doc[new]]
            first, last = _first_and_last(anchors, ids)
            yield _columns(anchor=anchors, apart=np.where(ids == first, 0, ids), id=ids, shared=first != last)

    return rows


def _window_rows(window: int) -> Callable:
    """``anchor, apart, id, start, names``: the windows around shared anchors, neighbours with one anchor in a row.

    Equal windows have equal anchors, so they meet under their anchor and are
    told apart by name there. As before, only a batch's first document with a window
    asks for an earlier one; the others are known to repeat it, need no name
    and travel by their id (``apart`` is not 0).
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = _WordNames()
        for batch in batches:
            has = np.flatnonzero(batch.column("anchors").is_valid().to_numpy(zero_copy_only=False))
            batch = batch.take(pa.array(has))
            b = _Batch(batch, names, window)
            anchors = window_anchors(b.names, window)[b.at].view(np.int64)
            wanted = np.zeros(len(anchors), bool)
            lists, ends = batch.column("anchors"), np.searchsorted(b.doc, np.arange(len(has) + 1))
            for i in range(len(has)):
                own = slice(ends[i], ends[i + 1])
                wanted[own] = np.isin(anchors[own], lists[i].values.to_numpy())
            at, doc, anchors = b.at[wanted], b.doc[wanted], anchors[wanted]
            name, ids = window_names(b.names, window)[at].view(np.int64), b.ids[doc]
            first, _ = _first_and_last(name, ids)
            known = ids != first
            anchors, name = np.where(known, 0, anchors), np.where(known, 0, name)
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(at) != 1) | (np.diff(doc) != 0) | (anchors[1:] != anchors[:-1]) | (known[1:] != known[:-1])
            row = np.flatnonzero(new)
            lists = pa.ListArray.from_arrays(pa.array(np.append(row, len(at)).astype(np.int32)), pa.array(name))
            yield _columns(
                anchor=anchors[row], apart=np.where(known, ids | 1, 0)[row], id=ids[row],
                start=(at - b.starts[doc])[row].astype(np.int32), names=lists,
            )

    return rows


def _keep_words(window: int, keep_untouched: bool) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, removed = [], [], []
            for text, starts in zip(batch.column("text"), batch.column("starts")):
                text = text.as_py() or b""
                words = text.split()
                counts.append(len(words))
                if starts.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    begin = starts.values.to_numpy()
                    np.add.at(change, begin, 1)
                    np.add.at(change, begin + window, -1)
                    words = [w for w, covers in zip(words, np.cumsum(change).tolist()) if not covers]
                removed.append(counts[-1] - len(words))
                if not keep_untouched or removed[-1]:
                    text = b" ".join(words)
                kept.append(text.decode("utf-8", "replace"))
            columns = {"n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
            columns = {"id": batch.column("id"), "row": batch.column("row")} | columns | {"kept_text": pa.array(kept, pa.string())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return rows


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13, keep_untouched: bool = False
) -> DataFrame:
    """``<id_col>, n_words, n_removed, kept_text, row``: every document without the passages of earlier ones.

    Words are what ASCII white space separates. A word goes when a run of
    ``window`` words that covers it also occurs in a document with a smaller
    id; all runs are judged on the texts as given. ``kept_text`` joins the
    other words by one space; with ``keep_untouched`` a text that loses nothing
    keeps its white space. ``row`` is a struct of all given columns but the text.
    Null, empty and short texts lose nothing, and a
    passage repeated inside one document stays. Ids are unique longs; a row without one is left out.
    An empty table gives an empty result.
    """
    row = F.struct(*(F.col(c) for c in docs.columns if c != text_col)).alias("row")
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), row)
    anchors = texts.select("id", "text").mapInArrow(
        _anchor_rows(window), "anchor long, apart long, id long, shared boolean"
    )
    same = Window.partitionBy("anchor", "apart")
    asked = F.max("shared").over(same) | (F.min("id").over(same) < F.max("id").over(same))
    shared = anchors.withColumn("shared", asked).where("shared").groupBy("id").agg(F.collect_set("anchor").alias("anchors"))
    # Both joins read the texts dealt out by id, which Spark shuffles once and reuses.
    windows = (
        texts.join(shared, "id", "left")
        .select("id", "text", "row", "anchors")
        .mapInArrow(_window_rows(window), "anchor long, apart long, id long, start int, names array<long>")
        .repartition("anchor", "apart")
        .select("anchor", "apart", "id", "start", F.posexplode("names").alias("nth", "name"))
    )
    first = F.min("id").over(Window.partitionBy("anchor", "apart", "name"))
    repeated = (
        windows.withColumn("first", first)
        .where("apart != 0 or first < id")
        .groupBy("id")
        .agg(F.collect_list(F.col("start") + F.col("nth")).alias("starts"))
    )
    result = T.StructType([
        T.StructField("id", T.LongType()), texts.schema["row"], T.StructField("n_words", T.LongType()),
        T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType()),
    ])
    return (
        texts.join(repeated, "id", "left")
        .select("id", "text", "row", "starts")
        .mapInArrow(_keep_words(window, keep_untouched), result)
        .withColumnRenamed("id", id_col)
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each row of ``documents`` once passages of earlier rows are removed, as a digest."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
