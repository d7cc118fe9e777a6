"""Exact duplicate documents by content-defined chunk recipes.

Texts are cut where their own content says so, so equal texts have equal
chunks. Each distinct chunk is moved once to check that its 64-bit identifier
is its own, and documents are then compared by their short lists of
identifiers instead of by their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwh.llm.tables import id_and_text, read_table, settle

#: A chunk has 256 to 4096 characters, or what is left of the text, and ends where two characters equal those five before them.
#: That happens every hundred characters or so in any alphabet; of the many signs from U+2000 on, such as Chinese ones, one is enough.
CHUNK = r"(?s).{256,4089}?(?:([\x00-\u1FFF]{2}).{3}\1|([^\x00-\u1FFF]).{3}\2)|.{1,4096}"


def normalized_text(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_chunks(text: Column) -> Column:
    """The content-defined chunks of ``text``, in order; none for an empty text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def ambiguous_chunks(chunks: DataFrame) -> DataFrame:
    """Identifiers that different chunks share, as one row with an array ``ids``.

    ``chunks`` has an array column ``chunks``. Distinct chunks are found before and after
    the shuffle, so a passage that many documents hold moves once per task.
    """
    distinct = chunks.select(F.explode("chunks").alias("chunk")).select(F.xxhash64("chunk").alias("id"), "chunk").distinct()
    shared = distinct.groupBy("id").agg(F.count("*").alias("n")).where("n > 1")
    return shared.agg(F.collect_set("id").alias("ids"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of equal texts, one row per document.

    Texts are equal when identical after white-space runs become one space;
    null counts as empty. Returns ``<id_col>, keep_id`` (the smallest id of the
    group), ``group_size, kept`` and ``text_sha256`` (of the normalized text).
    Ids are unique; a row without one is left out. An empty table gives an empty result; other columns are not read.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn("text", normalized_text(F.col("text")))
    chunked = texts.select("id", F.sha2("text", 256).alias("text_sha256"), text_chunks(F.col("text")).alias("chunks"))
    # Two chunks share one of 2^64 identifiers about once in 10^10 chunks, so this set stays tiny at any size.
    ambiguous = settle(ambiguous_chunks(chunked)).select("ids").scalar()
    # An ambiguous chunk stands in the recipe itself, next to its identifier.
    recipe = F.transform(
        "chunks",
        lambda c: F.struct(F.xxhash64(c).alias("id"), F.when(F.array_contains("ids", F.xxhash64(c)), c).alias("chunk")),
    )
    recipes = settle(chunked.withColumn("ids", ambiguous).select("id", "text_sha256", recipe.alias("recipe")))
    groups = recipes.groupBy("recipe").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which rows of the ``documents`` table repeat an earlier text exactly."""
    return exact_duplicates(read_table(spark, folder, "documents"))
