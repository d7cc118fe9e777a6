"""Deduplication operators against plain Python versions of the same rules."""

import hashlib
import random
import re

import xxhash
from pyspark.sql import functions as F

from fleetwh.llm.components import connected_components
from fleetwh.llm.exact_dedup import exact_duplicates, text_chunks
from fleetwh.llm.simhash import fingerprint, near_fingerprints, simhash_components
from fleetwh.llm.substring_dedup import remove_repeated_passages
from tests.llm.conftest import TEXTS


def test_components_take_the_smallest_id_also_on_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(5, 3), (3, 5), (7, 7), (None, 4)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {5: 3} | {i: 10 for i in range(11, 61)}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "A b c\td a b c"
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in ("a b c", "b c d", "c d a", "d a b", "a b c")]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode()) % 2**64 == expected
    assert fingerprint(None) == fingerprint(b" \n") == 0


def test_all_near_fingerprints_are_found(spark):
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(50)}
    prints |= {p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in list(prints) for _ in range(3)}
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    found = near_fingerprints(spark.createDataFrame([(p, i) for i, p in enumerate(signed)], "fp long, id long"))
    expected = {
        frozenset((i, j)) for i, a in enumerate(signed) for j, b in enumerate(signed)
        if i < j and ((a ^ b) % 2**64).bit_count() <= 2
    }
    assert {frozenset(r) for r in found.collect()} == expected


def test_simhash_components_of_odd_texts(spark, odd_docs):
    found = {r.doc_id: r for r in simhash_components(odd_docs).collect()}
    assert sorted(found) == list(range(len(TEXTS)))
    assert {found[i].component_id for i in (0, 1, 2)} == {0} and found[0].fingerprint == "0" * 16
    assert found[5].component_id == found[8].component_id == 3
    assert simhash_components(odd_docs.limit(0)).count() == 0


def test_exact_duplicates_of_odd_texts(spark, odd_docs):
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    found = {r.doc_id: r for r in exact_duplicates(odd_docs).collect()}
    for i, text in enumerate(normal):
        same = [j for j, other in enumerate(normal) if other == text]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (same[0], len(same), i == same[0])
        assert found[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_duplicates(odd_docs.limit(0)).count() == 0


def test_chunks_are_short_and_follow_the_content_in_any_script(spark):
    rng = random.Random(5)
    alphabets = ["ABCDEFGHIJ    ", "абвгдежзик   ", "éèàùçrstln   ", "".join(map(chr, range(0x4E00, 0x4E64)))]
    texts = ["".join(rng.choices(a, k=60_000)) for a in alphabets]
    texts.append("".join(map(chr, range(0x4E00, 0x9E00))))  # no character occurs twice
    rows = [(i, start + t) for i, t in enumerate(texts) for start in ("", "another start ")]
    chunked = spark.createDataFrame(rows, "id int, text string").select("id", "text", text_chunks(F.col("text")).alias("chunks"))
    found = chunked.collect()
    assert all("".join(r.chunks) == r.text and max(map(len, r.chunks)) <= 4096 for r in found)
    for i in range(len(alphabets)):
        one, other = (set(r.chunks) for r in found if r.id == i)
        assert len(one & other) > len(one) / 2


def without_repeats(texts, window):
    """Words kept per text, by comparing all windows."""
    first, kept = {}, []
    words = [(t or "").encode().split() for t in texts]
    for doc, w in enumerate(words):
        for i in range(len(w) - window + 1):
            first.setdefault(tuple(w[i : i + window]), doc)
    for doc, w in enumerate(words):
        gone = {j for i in range(len(w) - window + 1) if first[tuple(w[i : i + window])] < doc for j in range(i, i + window)}
        kept.append(b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    return kept


def test_repeated_passages_go(spark, odd_docs):
    found = {r.doc_id: r.kept_text for r in remove_repeated_passages(odd_docs).collect()}
    assert [found[i] for i in range(len(TEXTS))] == without_repeats(TEXTS, 13)
    assert remove_repeated_passages(odd_docs.limit(0)).count() == 0


def test_repeated_passages_in_random_texts_of_few_words(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: r.kept_text for r in remove_repeated_passages(docs).collect()}
    assert [found[i] for i in range(len(texts))] == without_repeats(texts, 13)


def similarity(a, b):
    """Jaccard similarity of two lines' runs of 8 characters, as UTF-16 has them."""
    codes = (line.encode("utf-16-le") for line in (a, b))
    first, second = ({c[i : i + 16] for i in range(0, max(len(c) - 15, 1), 2)} for c in codes)
    return len(first & second) / len(first | second)


def assert_linked_as_all_pairs(spark, component, pairs):
    """Pairs that share a band decide; a pair that shares none may be linked through others."""
    expected = connected_components(spark.createDataFrame([p for p, shared in pairs.items() if shared], "a long, b long"))
    assert component == {r.node: r.component for r in expected.collect()}
    together = sum(component.get(i, i) == component.get(j, j) for i, j in pairs)
    assert len(pairs) > 100 and together >= 0.97 * len(pairs)
