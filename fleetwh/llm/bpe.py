"""Byte-level BPE: encode by speculation and verification, decode by table.

A word's tokens are first guessed by taking the longest vocabulary entry at
each place. A sequence of tokens is what merging would give exactly when every
two neighbours, taken alone, stay as they are; that is tested for all
neighbours of all new words at once. Only words that fail are merged for real.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwh.llm.tables import id_and_text, read_table

VOCABULARY = "byte_bpe_50k.json"
#: How texts fall into words; white space is Unicode's.
WORDS = regex.compile(
    r" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Characters of text split into words at a time, and distinct words a task remembers.
CHARACTERS_AT_ONCE, WORDS_KEPT = 1_000_000, 300_000
#: A character that no byte stands for.
BETWEEN_WORDS = "\u0100"
#: Longer words, in characters, are merged one by one.
LONG_WORD = 64


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable ones for themselves, the others from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """A tokenizer read from the text of a ``tokenizers`` JSON file with a byte-level BPE model."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = _byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocabulary = {t: i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.ids = {raw(t): i for t, i in vocabulary.items()}
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        # rank of a merge and what it gives, by the pair of ids
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(merges)}
        self.byte_ids = [self.ids[bytes([b])] for b in range(256)]
        self.texts = dict(zip(self.ids.values(), self.ids)) | {i: t.encode() for t, i in self.special.items()}
        # When each token is made and of what; single bytes are there from the start and made of themselves.
        size = max(self.texts) + 1
        self._made, self._left, self._right = np.full(size, -1), np.arange(size), np.arange(size)
        for (left, right), (rank, token) in self.merges.items():
            if self._made[token] >= 0 or rank <= max(self._made[left], self._made[right]):
                raise ValueError(f"token {token} is made twice or before its parts")
            self._made[token], self._left[token], self._right[token] = rank, left, right
        pairs = np.array([a << 32 | b for a, b in self.merges], np.int64)
        self._pair_ranks = np.argsort(pairs)  # merges are listed by rank
        self._pairs = pairs[self._pair_ranks]
        self._products = np.array([token for _, token in self.merges.values()], np.int64)
        self._longest = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self._longest.add_word(token.decode("latin-1"), i)
        self._longest.make_automaton()
        self._special_pattern = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self._words: dict[str, bytes] = {}

    def guess(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The longest vocabulary entry at each place, from left to right, and the number of the word it is in."""
        raw = [w.encode().decode("latin-1") for w in words]
        ends = np.cumsum([len(w) + 1 for w in raw]) - 1
        found = self._longest.iter_long(BETWEEN_WORDS.join(raw))
        at, tokens = np.fromiter(chain.from_iterable(found), np.int64).reshape(-1, 2).T
        return tokens, np.searchsorted(ends, at)

    def merge_short(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The exact encoding of many words at once, each merging its best pair in every round.

        Returns the tokens of all words and where each word starts among them.
        """
        tokens = np.array(self.byte_ids)[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        never = len(self.merges)
        done_tokens, done_words = [], []
        while len(tokens):
            rank = np.full(len(tokens), never)
            rank[:-1] = np.where(word[:-1] == word[1:], self._ranks(tokens[:-1], tokens[1:]), never)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            # The lowest rank of each word, then the leftmost place.
            best = np.minimum.reduceat(rank << 32 | np.arange(len(tokens)), starts)
            merging = best >> 32 < never
            going = np.repeat(merging, np.diff(starts, append=len(tokens)))
            done_tokens.append(tokens[~going])
            done_words.append(word[~going])
            at = best[merging] & 0xFFFFFFFF
            tokens[at] = self._products[best[merging] >> 32]
            going[at + 1] = False
            tokens, word = tokens[going], word[going]
        tokens, word = np.concatenate([tokens, *done_tokens]), np.concatenate([word, *done_words])
        order = np.argsort(word, kind="stable")
        return tokens[order], np.searchsorted(word[order], np.arange(len(words) + 1))

    def merge(self, word: bytes) -> list[int]:
        """The exact encoding: always merge the pair of lowest rank, the leftmost first.

        A heap holds the pairs, so the time grows little faster than the word.
        """
        tokens: list[int | None] = [self.byte_ids[b] for b in word]
        size = len(tokens)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        todo = [(self.merges[p][0], i, p) for i, p in enumerate(zip(tokens, tokens[1:])) if p in self.merges]
        heapq.heapify(todo)
        while todo:
            _, i, pair = heapq.heappop(todo)
            j = after[i]
            if j >= size or (tokens[i], tokens[j]) != pair:
                continue
            tokens[i], tokens[j] = self.merges[pair][1], None
            after[i] = after[j]
            if after[i] < size:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < size:
                    near = tokens[left], tokens[after[left]]
                    if near in self.merges:
                        heapq.heappush(todo, (self.merges[near][0], left, near))
        return [t for t in tokens if t is not None]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge; the number of merges where there is none."""
        asked = left << 32 | right
        at = np.searchsorted(self._pairs, asked).clip(max=len(self._pairs) - 1)
        return np.where(self._pairs[at] == asked, self._pair_ranks[at], len(self._pairs))

    def neighbours_stay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of neighbouring tokens, whether merging leaves the two as they are.

        Both tokens are taken apart again in the reverse order of merging. The two
        parts that meet at the border must never have a merge that comes
        before each of them is merged with its other neighbour.
        """
        never = len(self.merges)
        stay, open_pairs = np.ones(len(left), bool), np.arange(len(left))
        left_until, right_until = np.full(len(left), never), np.full(len(left), never)
        while len(open_pairs):
            rank = self._ranks(left, right)
            # Of equal merges the leftmost comes first.
            joined = (rank < left_until) & (rank <= right_until) & (rank < never)
            stay[open_pairs[joined]] = False
            more = ~joined & (np.maximum(self._made[left], self._made[right]) >= 0)
            open_pairs, left, right, left_until, right_until = (x[more] for x in (open_pairs, left, right, left_until, right_until))
            split_left = self._made[left] > self._made[right]
            left_until = np.where(split_left, self._made[left], left_until)
            right_until = np.where(split_left, right_until, self._made[right])
            left, right = np.where(split_left, self._right[left], left), np.where(split_left, right, self._left[right])
        return stay

    def _learn(self, words: Iterable[str]) -> None:
        """Encode words not met before and remember their ids as packed 32-bit numbers."""
        new = [w for w in words if w not in self._words]
        if not new:
            return
        tokens, word = self.guess(new)
        inside = np.flatnonzero(word[:-1] == word[1:])
        pairs, which = np.unique(tokens[inside] << 32 | tokens[inside + 1], return_inverse=True)
        stay = self.neighbours_stay(pairs >> 32, pairs & 0xFFFFFFFF)[which]
        self._remember(new, tokens, np.searchsorted(word, np.arange(len(new) + 1)))
        wrong = [new[k] for k in np.unique(word[inside[~stay]]).tolist()]
        short = [w for w in wrong if len(w) <= LONG_WORD]
        self._remember(short, *self.merge_short([w.encode() for w in short]))
        self._words.update((w, np.array(self.merge(w.encode()), "<i4").tobytes()) for w in wrong if len(w) > LONG_WORD)

    def _remember(self, words: list[str], tokens: np.ndarray, starts: np.ndarray) -> None:
        packed, places = tokens.astype("<i4").tobytes(), (4 * starts).tolist()
        self._words.update((w, packed[a:b]) for w, a, b in zip(words, places, places[1:]))

    def _parts(self, text: str) -> list[str]:
        """Words and special tokens of a text, in order."""
        if not any(s in text for s in self.special):
            return WORDS.findall(text)
        parts, at = [], 0
        for found in self._special_pattern.finditer(text):
            parts += [*WORDS.findall(text[at : found.start()]), found[0]]
            at = found.end()
        return parts + WORDS.findall(text[at:])

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The token ids of each text."""
        self._words.update((t, np.array([i], "<i4").tobytes()) for t, i in self.special.items())
        held: list[list[str]] = []
        size = 0
        for text in chain(texts, [None]):
            if text is not None:
                held.append(self._parts(text))
                size += len(text)
            if text is None or size >= CHARACTERS_AT_ONCE:
                latest = set(chain.from_iterable(held))
                self._learn(latest)
                for parts in held:
                    yield np.frombuffer(b"".join(map(self._words.__getitem__, parts)), "<i4")
                if len(self._words) > WORDS_KEPT:  # the latest words hold the frequent ones
                    self._words = {w: self._words[w] for w in latest.union(self.special)}
                held, size = [], 0

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a sequence of ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> ByteBpe:
    """One tokenizer per Python worker, not per task."""
    return ByteBpe(definition)


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer file; it travels with the job, so executors need no copy."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, ids``: the token ids of every whole text.

    ``definition`` is the text of a byte-level BPE file of the ``tokenizers``
    library. Special tokens written out in a text get their own id; none are
    added. Null and empty texts have no ids. Rows without an id are left out; an empty
    table gives an empty result.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(definition)
        for batch in batches:
            ids = list(bpe.encode(t.as_py() or "" for t in batch.column("text")))
            offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*ids, np.empty(0, "<i4")])))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists], ["id", "ids"])

    texts = id_and_text(docs, id_col, text_col)
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, definition: str, ids_col: str = "ids", to: str = "decoded") -> DataFrame:
    """Add the text of each array of ids as column ``to``; a null array gives null."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = _tokenizer(definition)
        for lists in batches:
            yield lists.map(lambda ids: None if ids is None else bpe.decode(ids.tolist()))

    return encoded.withColumn(to, decode(ids_col))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to.

    ``tokenizers`` is the folder of vocabulary files (by default ``$TOKENIZER_DIR``).
    """
    definition = read_vocabulary(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = encode_texts(read_table(spark, folder, "documents"), definition)
    return decode_ids(encoded, definition).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
