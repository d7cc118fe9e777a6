"""Classifiers on held-out rows, tokenizers against the tokenizers library, packing, neighbours and URL lists."""

import datetime as dt
import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import keep_known_languages
from fleetwh.llm import bpe, language_id, packing, text_quality
from fleetwh.llm.byte_cnn import FILTERS, WIDTHS, WINDOW, ByteCnn, text_windows
from fleetwh.llm.nearest import nearest_vectors
from fleetwh.llm.tables import read_table
from fleetwh.llm.url_filters import match_captures, validity_intervals
from tests.llm.conftest import TEXTS


def test_languages_of_held_out_documents(spark, data_root, odd_docs):
    folder = os.path.join(data_root, "sf0.01")
    truth = {r.doc_id: r.lang for r in read_table(spark, folder, "documents").select("doc_id", "lang").collect()}
    rows = [r for r in language_id.document_languages(spark, folder).collect() if r.held_out]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and 0 <= r.score <= 1 for r in rows)
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in rows]) > 0.95
    untaught = language_id.learn_languages(odd_docs.select(F.col("doc_id").alias("id"), "text", F.lit(None).cast("string").alias("label")))
    assert {r.found.lang for r in odd_docs.select(untaught.predict(F.col("text")).alias("found")).collect()} == {"und"}


def test_documents_in_several_known_languages_stay(spark):
    # Made-up languages of one alphabet each.
    rng = np.random.default_rng(6)
    alphabets = {"aa": "abcde ", "bb": "fghij ", "cc": "klmno ", "dd": "pqrst "}
    text = lambda lang, n: "".join(rng.choice(list(alphabets[lang]), n))
    rows = [(i, text(lang, 1500), lang) for i, lang in enumerate(list(alphabets) * 60)]
    rows += [(1000, "".join(text(lang, 4000) for lang in alphabets), None), (1001, "12 34", None)]
    kept = keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert {r.doc_id for r in kept.where("doc_id >= 240").collect()} == {1000}


def test_documents_without_language_labels_stay(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    assert keep_known_languages(spark, docs, "").count() == 2
    assert keep_known_languages(spark, docs.limit(0), "").count() == 0


def test_quality_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = {r.doc_id: r.quality for r in read_table(spark, folder, "labels").collect()}
    rows = [r for r in text_quality.document_quality(spark, folder).collect() if r.held_out and r.doc_id in truth]
    assert np.mean([truth[r.doc_id] == r.predicted for r in rows]) > 0.9


def test_byte_bpe_equals_the_library(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    library, definition = Tokenizer.from_file(path), bpe.read_vocabulary(path)
    rng = np.random.default_rng(0)
    letters = list("abe  \n\t'str<|>x1é中ß  ") + ["<|endoftext|>", "ing", " the"]
    texts = ["".join(rng.choice(letters, rng.integers(0, 40))) for _ in range(500)] + ["ab" * 200, "a" * 300]
    for text, ids in zip(texts, bpe.ByteBpe(definition).encode(texts)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    found = bpe.decode_ids(bpe.encode_texts(odd_docs, definition), definition).collect()
    assert {r.doc_id: r.decoded for r in found} == {i: t or "" for i, t in enumerate(TEXTS)}


def test_packed_pieces_hold_all_tokens(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    library, definition = Tokenizer.from_file(path), bpe.read_vocabulary(path)
    rows = packing.pack_documents(odd_docs, definition).orderBy("sequence_id", "offset").collect()
    filled = {}
    for r in rows:
        ids = np.array(library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [0], "<u4")
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert len(filled) == 2 and max(filled.values()) <= 2048
    assert packing.pack_documents(odd_docs.limit(0), definition).count() == 0


def test_plans_fill_sequences():
    rng = np.random.default_rng(3)
    counts = np.bincount(rng.integers(1, 129, 20_000), minlength=129)
    plan = packing.plan_packing(counts, 128)
    assert plan.sequences <= 1.01 * (counts @ np.arange(129)) / 128 + 1


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0, None]), (2004, [1.0] * 3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_vectors(table, table.where("vec_id % 50 = 0"), 10).collect()
    hits = 0
    for q in range(0, 1500, 50):
        scores = vectors.astype(float) @ vectors[q].astype(float)
        scores[q] = -np.inf
        expected = np.lexsort((np.arange(1500), -scores))[:10]
        own = sorted((r.rank, r.vec_id) for r in found if r.query_id == q)
        assert [r for r, _ in own] == list(range(1, 11))
        hits += len({v for _, v in own} & set(expected.tolist()))
    assert hits >= 0.9 * 300
    assert nearest_vectors(table.limit(0), table, 10).count() == 0


def test_captures_meet_the_lists_of_their_day(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    changes = [("bad.org", "spam", day(2), True), ("bad.org", "spam", day(3), True), ("bad.org", "spam", day(5), False),
               ("x.bad.org", "adult", day(4), True), (None, "spam", day(1), True)]
    lists = validity_intervals(spark.createDataFrame(changes, "domain string, category string, changed_at timestamp, listed boolean"))
    assert lists.count() == 2
    captures = [(1, "http://bad.org/a", day(1)), (2, "https://u@BAD.org:80/a", day(2)), (3, "http://x.bad.org", day(4)),
                (4, "http://bad.org/", day(5)), (5, "http://notbad.org/", day(4)), (6, None, day(4)), (7, "http://x.bad.org", None)]
    found = match_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"), lists)
    assert {r.page_id: r.domain for r in found.collect()} == {
        1: None, 2: "bad.org", 3: "x.bad.org", 4: None, 5: None, 6: None, 7: None
    }


def test_random_captures_against_a_plain_loop(spark):
    # Made-up hosts, most of them below one domain.
    rng = random.Random(7)
    day = lambda: dt.datetime(2024, 1, rng.randrange(1, 20))
    domains = ["org", "a.org", "b.a.org", "c.b.a.org", "d.com", "com"]
    changes = [(rng.choice(domains), rng.choice(["spam", "adult", None]), day(), rng.random() < 0.6) for _ in range(40)]
    captures = [(i, f"http://{rng.choice(['x.', ''])}{rng.choice(domains)}/{i}", day()) for i in range(300)]

    def listed(domain, category, at):
        own = [(when, not on) for d, c, when, on in changes if (d, c) == (domain, category) and when <= at]
        return bool(own) and not max(own)[1]

    def entry(url, at):
        labels = url.split("/")[2].split(".")
        for domain in (".".join(labels[i:]) for i in range(len(labels))):
            found = [c for c in (None, "adult", "spam") if listed(domain, c, at)]
            if found:
                return domain, found[0]
        return None, None

    lists = validity_intervals(spark.createDataFrame(changes, "domain string, category string, changed_at timestamp, listed boolean"))
    table = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp")
    found = {r.page_id: (r.domain, r.category) for r in match_captures(table, lists).collect()}
    assert found == {i: entry(url, at) for i, url, at in captures}
    assert match_captures(table.limit(0), lists).count() == 0
    assert not any(r.blocked for r in match_captures(table, lists.limit(0)).collect())


def test_each_capture_of_a_page_is_judged_at_its_own_time(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    lists = validity_intervals(spark.createDataFrame(
        [("bad.org", "spam", day(3), True)], "domain string, category string, changed_at timestamp, listed boolean"
    ))
    captures = [(1, "http://bad.org/", day(2)), (1, "http://bad.org/", day(4)), (None, "http://bad.org/", day(5)),
                (None, "http://good.org/", day(5)), (2, None, day(5)), (3, "http://bad.org/", None)]
    found = match_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"), lists)
    assert sorted((r.page_id or 0, r.fetched_at or day(1), r.blocked) for r in found.collect()) == [
        (0, day(5), False), (0, day(5), True), (1, day(2), False), (1, day(4), True), (2, day(5), False), (3, day(1), False)
    ]


def test_bulk_merging_and_the_neighbour_test_agree_with_merging_word_by_word():
    tokenizer = bpe.ByteBpe(bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)))
    words = [b"a", b"aaaaaaa", b" unbelievable", b"xqzzkjw", "Журнал".encode(), b"=====----", b"1000000"]
    tokens, starts = tokenizer.merge_short(words)
    merged = [tokenizer.merge(w) for w in words]
    assert [tokens[a:b].tolist() for a, b in zip(starts, starts[1:])] == merged
    some = [tokenizer.ids[p] for p in (b"a", b"aa", b"in", b"ing", b" the", b"th", b"e", b"er", b"==", b"=")]
    left, right = np.repeat(some, len(some)), np.tile(some, len(some))
    alone = [tokenizer.merge(tokenizer.texts[a] + tokenizer.texts[b]) == [a, b] for a, b in zip(left.tolist(), right.tolist())]
    assert tokenizer.neighbours_stay(left, right).tolist() == alone
    assert len(set(alone)) == 2


def test_network_equals_a_direct_convolution():
    rng = np.random.default_rng(9)
    network = ByteCnn(
        {w: rng.normal(size=(w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
        rng.normal(size=(FILTERS * len(WIDTHS) + 1, 3)).astype(np.float32),
    )
    texts = [b"", b"a", rng.bytes(WINDOW), rng.bytes(5 * WINDOW + 7)]
    for text, found in zip(texts, network.text_logits(texts)):
        for window, scores in zip(text_windows(text), found, strict=True):
            strongest = [
                max(0, max(sum(w[i, window[at + i], f] for i in range(width)) for at in range(WINDOW - width + 1)))
                for width, w in network.filters.items() for f in range(FILTERS)
            ]
            assert np.allclose(np.array([*strongest, 1]) @ network.dense, scores, atol=1e-3)


def test_quality_of_odd_texts(spark, odd_docs):
    learn = lambda label: text_quality.learn_quality(odd_docs.select(F.col("doc_id").alias("id"), "text", label.alias("label")))
    network = learn(F.col("doc_id") % 2)
    odd = odd_docs.select("text").union(spark.createDataFrame([("long text " * 100_000,), (None,), ("",)], "text string"))
    scores = [r.score for r in odd.select(text_quality.quality_score(network, F.col("text")).alias("score")).collect()]
    assert len(scores) == odd.count() and all(0 <= s <= 1 for s in scores) and scores[-1] == scores[-2]
    assert learn(F.lit(1)) is None and learn(F.lit(None).cast("int")) is None
    untaught = odd.select(text_quality.quality_score(None, F.col("text")).alias("score")).distinct().collect()
    assert [r.score for r in untaught] == [0.5]
    assert odd.limit(0).select(text_quality.quality_score(network, F.col("text"))).count() == 0


def test_empty_tables_of_languages_and_tokens(spark, odd_docs):
    empty = odd_docs.limit(0)
    definition = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    assert bpe.decode_ids(bpe.encode_texts(empty, definition), definition).count() == 0
    model = language_id.learn_languages(odd_docs.select(F.col("doc_id").alias("id"), "text", F.lit("aa").alias("label")))
    assert empty.select(model.predict(F.col("text")).alias("found")).collect() == []
