"""Text quality scores from a byte-level convolutional network."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwh.llm.byte_cnn import ByteCnn, softmax, train
from fleetwh.llm.tables import read_table
from fleetwh.llm.training_sample import held_out, sample_windows

#: Score from which a text counts as good.
GOOD_FROM = 0.3
#: A chunk's probability is trusted up to this distance from 0 and 1, so that no single chunk decides a long text.
LEAST_DOUBT = 1e-4


def learn_quality(labelled: DataFrame, documents: int = 10_000) -> ByteCnn | None:
    """Train on a sample of about ``documents`` rows of ``id, text, label`` (1 good, 0 bad).

    The rarer label weighs as much in total as the other. Rows with a null text
    or label teach nothing; None when a label is missing altogether.
    """
    windows, labels = sample_windows(labelled, documents)
    labels = np.array(labels, np.int64)
    good = labels.mean() if len(labels) else 0
    if not 0 < good < 1:
        return None
    return train(windows, labels, 2, np.where(labels == 1, 0.5 / good, 0.5 / (1 - good)).astype(np.float32))


def quality_score(network: ByteCnn | None, text: Column) -> Column:
    """The probability (0 to 1) that a text is good, from overlapping chunks that cover all of it.

    Each chunk's log-odds count alike. Null and empty texts are scored as an
    empty chunk; without a network every score is 0.5.
    """

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            odds = []
            for z in network.text_logits(t or b"" for t in texts):
                p = softmax(z)[:, 1].astype(float).clip(LEAST_DOUBT, 1 - LEAST_DOUBT)
                odds.append(np.log(p / (1 - p)).mean())
            yield pd.Series(1 / (1 + np.exp(-np.array(odds, float))))

    return F.lit(0.5) if network is None else scores(text.cast("binary"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every row of ``documents``, learned from the labelled ones that are not held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    learnable = labels.where(~held_out(F.col("doc_id"))).where("quality in (0, 1)").select("doc_id", F.col("quality").alias("label"))
    network = learn_quality(docs.select("doc_id", "text").join(learnable, "doc_id").withColumnRenamed("doc_id", "id"))
    scored = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(network, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
