"""Packing tokenized documents into training sequences of fixed length.

How documents are combined depends only on how many there are of each length.
Patterns of up to three lengths that fill a sequence exactly are repeated as a
non-negative least-squares fit to that histogram says; what rounding leaves
over is packed by best fit. Documents then find their places in the plan by
their rank within their length.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetwh.llm.bpe import read_vocabulary
from fleetwh.llm.tables import id_and_text, read_table, settle
from fleetwh.operators.numbering import number_rows

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS, END_OF_DOCUMENT = 2048, 0
#: Characters of text looked at together, and distinct parts a task remembers.
CHARACTERS_AT_ONCE, PARTS_KEPT = 1_000_000, 300_000
FIT_STEPS = 300
#: How lower-case text falls into the vocabulary's parts; the second does the same for ASCII, faster.
PARTS = regex.compile(r"\p{L}+|'s|'t|'re|'ve|'m|'ll|'d|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
ASCII_PARTS = re.compile(r"[a-z]+|'s|'t|'re|'ve|'m|'ll|'d|[0-9]|[^\t-\r a-z0-9]+")


@lru_cache(maxsize=1)
def _own_rules() -> frozenset[str]:
    """Characters left to the tokenizer itself: those that only the newest Unicode tables call letters or digits,
    and the capital sigma, which Python lower-cases by its place in the word."""
    unassigned = "".join(c for c in map(chr, range(0x110000)) if unicodedata.category(c) == "Cn")
    return frozenset(regex.findall(r"[\p{L}\p{N}]", unassigned) + ["\u03a3"])


class PartEncoder:
    """Token ids of texts, for a BPE file whose tokens don't cross white space or kinds of characters.

    Such parts (runs of letters, digits, other signs) repeat, so each distinct one is encoded once.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self._whole = Tokenizer.from_str(definition)
        self._special = [t["content"] for t in spec["added_tokens"]]
        # For parts, which are normalized and split already.
        plain = {"normalizer": None, "added_tokens": []}
        plain["pre_tokenizer"] = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        self._plain = Tokenizer.from_str(json.dumps(spec | plain))
        self._known: dict[str, bytes] = {}

    def _parts(self, text: str) -> list[str] | bytes:
        """The parts of a text, or its ids where only the tokenizer itself can split it."""
        plain = text.isascii()
        if any(s in text for s in self._special) or not (plain or _own_rules().isdisjoint(text)):
            return array("I", self._whole.encode(text, add_special_tokens=False).ids).tobytes()
        return ASCII_PARTS.findall(text.lower()) if plain else PARTS.findall(unicodedata.normalize("NFC", text).lower())

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as packed little-endian 32-bit numbers."""
        held: list[list[str] | bytes] = []
        size = 0
        for text in chain(texts, [None]):
            if text is not None:
                held.append(self._parts(text))
                size += len(text)
            if text is None or size >= CHARACTERS_AT_ONCE:
                latest = set(chain.from_iterable(h for h in held if isinstance(h, list)))
                new = list(latest.difference(self._known))
                found = self._plain.encode_batch_fast(new, add_special_tokens=False)
                self._known.update((p, array("I", e.ids).tobytes()) for p, e in zip(new, found))
                for parts in held:
                    yield b"".join(map(self._known.__getitem__, parts)) if isinstance(parts, list) else parts
                if len(self._known) > PARTS_KEPT:  # the latest parts hold the frequent ones
                    self._known = {p: self._known[p] for p in latest}
                held, size = [], 0


@lru_cache(maxsize=2)
def _encoder(definition: str) -> PartEncoder:
    """One encoder per Python worker, not per task."""
    return PartEncoder(definition)


def token_pieces(docs: DataFrame, definition: str, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, piece, start, length, ids_crc32``: tokenized documents, the long ones cut.

    A document is its token ids and a final ``END_OF_DOCUMENT``; only one of more than ``capacity``
    tokens is cut, into full pieces and a rest.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        encoder = _encoder(definition)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            rows = []
            texts = (t.as_py() or "" for t in batch.column("text"))
            for i, data in enumerate(encoder.encode(texts)):
                data += end
                rows += [
                    (i, at // 4, min(len(data) - at, 4 * capacity) // 4, zlib.crc32(data[at : at + 4 * capacity]))
                    for at in range(0, len(data), 4 * capacity)
                ]
            doc, start, length, crc = np.array(rows, np.int64).reshape(-1, 4).T
            columns = {"id": batch.column("id").take(pa.array(doc)), "piece": (start // capacity).astype(np.int32)}
            columns |= {"start": start, "length": length, "ids_crc32": crc}
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))

    return id_and_text(docs, id_col, text_col).mapInArrow(
        pieces, "id long, piece int, start long, length long, ids_crc32 long"
    )


def _exact_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All ways to fill ``capacity`` with one, two or three of ``lengths``, as ascending rows padded with zeros."""
    present = np.zeros(capacity + 1, bool)
    present[lengths] = True
    found = [np.array([[0, 0, capacity]])] if present[capacity] else []
    rest = capacity - lengths
    pair = (rest >= lengths) & present[rest]
    found.append(np.stack([np.zeros(pair.sum(), int), lengths[pair], rest[pair]], 1))
    for a in lengths:
        b = lengths[(lengths >= a) & (lengths <= (capacity - a) // 2)]
        b = b[present[capacity - a - b]]
        found.append(np.stack([np.full(len(b), a), b, capacity - a - b], 1))
    return np.concatenate(found)


def _fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whole repeats of each pattern: a non-negative least-squares fit to the counts, rounded down to what there is."""
    size = len(counts)
    used = lambda x: np.bincount(patterns.ravel(), np.repeat(x, patterns.shape[1]), size) * (np.arange(size) > 0)
    # No more patterns than this touch one length, and each touches three: a bound on the curvature.
    bound = 3 * np.bincount(patterns.ravel(), minlength=size)[1:].max()
    x = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(FIT_STEPS):
        missing = counts - used(ahead)
        missing[0] = 0
        new = np.maximum(ahead + missing[patterns].sum(axis=1) / bound, 0)
        next_pace = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead = new + (pace - 1) / next_pace * (new - x)
        x, pace = new, next_pace
    scale = np.minimum(1, counts / np.maximum(used(x), 1e-9))
    scale[0] = 1
    return np.floor(x * scale[patterns].min(axis=1) + 1e-9).astype(np.int64)


def _best_fit(counts: np.ndarray, capacity: int) -> list[tuple[list[tuple[int, int]], int]]:
    """Pack counts of lengths, longest first, each where it leaves least room.

    Equal sequences are kept as one pattern with a number of repeats, so the
    work depends on the lengths that occur, not on the number of documents.
    """
    open_by_room: dict[int, list[tuple[tuple[tuple[int, int], ...], int]]] = defaultdict(list)
    open_by_room[capacity] = [((), int(counts.sum()))]
    for length in range(len(counts) - 1, 0, -1):
        left = int(counts[length])
        while left:
            room = next(r for r in range(length, capacity + 1) if open_by_room[r])
            pattern, repeats = open_by_room[room].pop()
            each = min(room // length, left)
            filled = min(repeats, left // each)
            if repeats > filled:
                open_by_room[room].append((pattern, repeats - filled))
            open_by_room[room - each * length].append(((*pattern, (length, each)), filled))
            left -= each * filled
    return [(list(p), n) for groups in open_by_room.values() for p, n in groups if p]


@dataclass
class PackingPlan:
    """Places of pieces by length and rank: from ``rank`` on, ``each`` to a sequence, from ``sequence`` and ``offset`` on."""

    length: np.ndarray
    rank: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given their lengths and ranks (from 0) within their length."""
        key = lambda n, r: n.astype(np.int64) << 48 | r
        k = np.searchsorted(key(self.length, self.rank), key(length, rank), side="right") - 1
        nth = rank - self.rank[k]
        return self.sequence[k] + nth // self.each[k], self.offset[k] + nth % self.each[k] * length


def plan_packing(counts: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> PackingPlan:
    """A plan for ``counts[n]`` pieces of each length n from 1 to ``capacity``."""
    counts = np.asarray(counts, np.int64)
    patterns = _exact_patterns(np.flatnonzero(counts), capacity)
    chosen: list[tuple[list[tuple[int, int]], int]] = []
    if len(patterns):
        repeats = _fit_repeats(patterns, counts)
        patterns, repeats = patterns[repeats > 0], repeats[repeats > 0]
        for row, n in zip(patterns.tolist(), repeats.tolist()):
            chosen.append(([(a, row.count(a)) for a in sorted(set(row)) if a], n))
        counts = counts - np.bincount(patterns.ravel(), np.repeat(repeats, 3), len(counts)).astype(np.int64) * (np.arange(len(counts)) > 0)
    next_rank: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for pattern, n in chosen + _best_fit(counts, capacity):
        offset = 0
        for length, each in pattern:
            rows.append((length, next_rank[length], each, sequence, offset))
            next_rank[length] += each * n
            offset += each * length
        sequence += n
    return PackingPlan(*np.array(sorted(rows), np.int64).reshape(-1, 5).T, sequence)


def pack_documents(
    docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Where every piece of every document stands in sequences of at most ``capacity`` tokens.

    ``definition`` is the text of a ``tokenizers`` file whose tokens don't cross white space. Returns
    ``<id_col>, piece, start, length, ids_crc32, sequence_id, offset``. Null and empty texts are a
    single end mark. Ids are unique longs; rows without one are left out. An
    empty table gives an empty result; other columns are not read.
    """
    pieces = settle(token_pieces(docs, definition, capacity, id_col, text_col))
    # At most `capacity` rows, whatever the number of documents.
    histogram = pieces.groupBy("length").count().collect()
    counts = np.zeros(capacity + 1, np.int64)
    for r in histogram:
        counts[r["length"]] = r["count"]
    plan, before = plan_packing(counts, capacity), np.cumsum(counts) - counts

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            sequence, offset = plan.place(length, number - 1 - before[length])
            batch = batch.drop_columns(["number"])
            yield batch.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    numbered = number_rows(pieces, [F.col("length"), F.col("id"), F.col("piece")], "number")
    return numbered.mapInArrow(
        place, "id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    ).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The ``documents`` table packed into sequences of 2048 tokens.

    ``tokenizers`` is the folder of vocabulary files (by default ``$TOKENIZER_DIR``).
    """
    definition = read_vocabulary(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY))
    return pack_documents(read_table(spark, folder, "documents"), definition)
