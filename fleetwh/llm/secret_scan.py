"""Finding passwords, keys and other secrets in texts.

Three patterns find what is written like a secret. What only looks random is
found by its tokens: a vocabulary made from ordinary text spends few tokens on
words of any language and many on random strings.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwh.llm.bpe import read_vocabulary
from fleetwh.llm.tables import id_and_text, read_table

#: Ranks file of the tokenizer and the pattern that cuts texts for it.
VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The patterns take in all they can first; what is then too short is dropped and not searched again.
ASSIGNMENT = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_STRING = re.compile(r"[0-9a-f]{24,}")
LEAST_ASSIGNED = 6
#: Kinds of findings, in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "random")

#: Random strings take more than a token for so many characters; written words take fewer.
RANDOM_BELOW = 1.8
UNBROKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Characters tokenized together, which bounds the time for very long strings.
PIECE = 256
# Strings that look random but are public: digests by their lengths (MD5, SHA-1, SHA-2),
# UUIDs, and numbers, dates and times with their separators.
PUBLIC = re.compile(
    r"""(?: [0-9a-fA-F]{32} | [0-9a-fA-F]{40} | [0-9a-fA-F]{56} | [0-9a-fA-F]{64} | [0-9a-fA-F]{96} | [0-9a-fA-F]{128}
    | [0-9a-fA-F]{8} (?:-[0-9a-fA-F]{4}){3} -[0-9a-fA-F]{12}
    | [0-9TZ+/_=-]+ )""",
    re.VERBOSE,
)


@lru_cache(maxsize=2)
def _encoding(ranks: str) -> tiktoken.Encoding:
    """One tokenizer per Python worker, not per task."""
    parsed = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    return tiktoken.Encoding("secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=parsed, special_tokens={})


def looks_random(string: str, encoding: tiktoken.Encoding) -> bool:
    """Whether an unbroken string has few characters per token and is no known digest or identifier."""
    if PUBLIC.fullmatch(string):
        return False
    tokens = sum(len(encoding.encode_ordinary("".join(piece))) for piece in batched(string, PIECE))
    return len(string) < RANDOM_BELOW * tokens


def find_in_text(text: str, encoding: tiktoken.Encoding) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of all findings by start; a random string that touches another finding isn't listed again."""
    found = [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[1]) >= LEAST_ASSIGNED]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in HEX_STRING.finditer(text)]
    found.sort(key=lambda f: (f[1], KINDS.index(f[0])))
    covered, at, random = sorted((start, end) for _, start, end in found), 0, []
    for m in UNBROKEN.finditer(text):
        while at < len(covered) and covered[at][1] <= m.start():
            at += 1
        free = at == len(covered) or covered[at][0] >= m.end()
        if free and looks_random(m[0], encoding):
            random.append(("random", *m.span()))
    return sorted(found + random, key=lambda f: (f[1], KINDS.index(f[0])))


def find_secrets(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, spans``: where each whole text holds secrets, as an array of ``kind, start, end`` by start.

    Positions count characters from 0, ends are exclusive. ``ranks`` is the text of a
    tiktoken vocabulary file. Null and empty texts have no spans. Rows without an
    id are left out, repeated rows are searched each; an empty table gives an empty result.
    """

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(ranks)
        for texts in batches:
            yield pd.Series([
                [dict(zip(("kind", "start", "end"), f)) for f in find_in_text(t or "", encoding)] for t in texts
            ], dtype=object)

    return id_and_text(docs, id_col, text_col).select(F.col("id").alias(id_col), spans.asNondeterministic()("text").alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Secrets in every row of ``documents``: counts by pattern, a digest of what the patterns found, and all spans.

    ``tokenizers`` is the folder of vocabulary files (by default ``$TOKENIZER_DIR``).
    """
    ranks = read_vocabulary(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY))
    found = find_secrets(read_table(spark, folder, "documents"), ranks)
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(of_kind, KINDS[:3]),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
