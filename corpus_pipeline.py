"""A training corpus from raw documents: language filter, three kinds of deduplication, and packing.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)`` and
returns a DataFrame; all but the last return the columns of the documents they
were given, so a step can be left out or run by itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwh.llm.bpe import read_vocabulary
from fleetwh.llm.exact_dedup import exact_duplicates
from fleetwh.llm.language_id import UNDETERMINED, learn_document_languages
from fleetwh.llm.packing import VOCABULARY, pack_documents
from fleetwh.llm.simhash import simhash_components
from fleetwh.llm.substring_dedup import remove_repeated_passages
from fleetwh.llm.tables import read_table, settle

#: A document is in no language the corpus wants if its best language scores less than this, over all of it and in most of its windows.
LEAST_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one or more languages the model knows; texts that are null or have no letters go.

    Where no document has a language label, no language can be learned, and all documents stay.
    """
    model = learn_document_languages(docs)
    if not model.languages:
        return docs
    found = model.predict(F.col("text"))
    marked = docs.select(F.struct("*").alias("document"), found.alias("found"))
    known = (F.col("found.lang") != UNDETERMINED) & (F.greatest("found.score", "found.window_score") >= LEAST_LANGUAGE_SCORE)
    return marked.where(known).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the smallest id."""
    gone = exact_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(settle(gone), "doc_id", "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by their fingerprints, the one with the smallest id."""
    gone = simhash_components(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(settle(gone), "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those of which nothing stays go.

    A document without such passages keeps its text as it is, white space included.
    """
    cut = remove_repeated_passages(docs, keep_untouched=True).where("n_removed = 0 or kept_text != ''")
    now = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return cut.select(*(now[c].alias(c) if c in now else F.col(f"row.{c}") for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of all documents in training sequences of 2048 tokens."""
    return pack_documents(docs, read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
