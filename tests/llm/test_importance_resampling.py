"""Weights and draws against direct counting of every feature."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from fleetwh.llm import importance_resampling
from fleetwh.llm.importance_resampling import resample

TARGET = ["One two three, one TWO!", None, "été à la plage"]


def expected(docs, target, percent, least_words, max_words, buckets, seed=2024):
    def features(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        runs = [" ".join(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(r.encode()) % buckets for r in runs]

    found = {i: features(t) for i, t in docs}
    s = Counter(b for _, f in found.values() for b in f)
    t = Counter(b for text in target for b in features(text)[1])
    in_docs, in_target = s.total() + buckets, t.total() + buckets
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * in_docs / ((s[b] + 1) * in_target)))
    rows = {}
    for i, (_, f) in found.items():
        u = (int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(map(gain, f))
        rows[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log(u))), None]
    long_enough = sorted((i for i in found if found[i][0] >= least_words), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(long_enough[: len(long_enough) * percent // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r) for i, r in rows.items()}


@pytest.mark.parametrize("max_words", [1, 3])
@pytest.mark.parametrize("head", [1, 5, 1000])
def test_draw_equals_direct_count(spark, odd_docs, monkeypatch, max_words, head):
    # The size of the head decides what is looked up and what is hashed, never the result.
    monkeypatch.setattr(importance_resampling, "HEAD_FEATURES", head)
    monkeypatch.setattr(importance_resampling, "COUNTED_AT_ONCE", 5)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    found = resample(odd_docs, target, percent=50, least_words=2, max_words=max_words, buckets=97)
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == expected(docs, TARGET, 50, 2, max_words, 97)


def test_empty_tables(spark, odd_docs):
    nothing = odd_docs.limit(0)
    assert resample(nothing, odd_docs).collect() == []
    assert resample(odd_docs, nothing).count() == odd_docs.count()
