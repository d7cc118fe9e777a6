"""Language identification with a byte-level convolutional network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwh.llm.byte_cnn import ByteCnn, softmax, train
from fleetwh.llm.tables import read_table
from fleetwh.llm.training_sample import held_out, sample_windows

UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """A network and the languages its classes stand for; without languages everything is undetermined."""

    languages: list[str]
    network: ByteCnn | None

    def predict(self, text: Column) -> Column:
        """A struct ``lang, score, window_score`` for a string column, from all of each text.

        The text's windows are classified and their probabilities averaged;
        ``score`` is the average of the winner. At least half of the windows have a
        language of their own with ``window_score`` or more, which stays high in a
        text of several languages. A text that is null or has no letter is ``und``
        with scores of 0.
        """

        @F.pandas_udf("lang string, score double, window_score double")
        def languages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                windows = [softmax(z) for z in self.network.text_logits(t or b"" for t in texts)]
                shares = np.array([w.mean(axis=0) for w in windows]).reshape(-1, len(self.languages))
                best = shares.argmax(axis=1)
                yield pd.DataFrame({
                    "lang": np.array(self.languages, object)[best],
                    "score": shares.max(axis=1, initial=0).clip(0, 1).astype(float),
                    "window_score": np.array([np.sort(w.max(axis=1))[len(w) // 2] for w in windows], float),
                })

        unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("window_score"))
        if self.network is None:
            return unknown
        return F.when(text.rlike(r"\p{L}"), languages(text.cast("binary"))).otherwise(unknown)


def learn_languages(labelled: DataFrame, documents: int = 10_000) -> LanguageModel:
    """Train on a sample of about ``documents`` rows of ``id, text, label``.

    Rows with a null text or label teach nothing; without any labelled row the
    model finds every text undetermined.
    """
    windows, labels = sample_windows(labelled, documents)
    if not labels:
        return LanguageModel([], None)
    languages = sorted(set(labels))
    classes = np.searchsorted(languages, labels)
    return LanguageModel(languages, train(windows, classes, len(languages)))


def learn_document_languages(docs: DataFrame) -> LanguageModel:
    """A model learned from ``text`` and ``lang`` of the documents that are not held out."""
    learnable = docs.where(~held_out(F.col("doc_id")))
    return learn_languages(learnable.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("label")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every row of ``documents``."""
    docs = read_table(spark, folder, "documents")
    model = learn_document_languages(docs)
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
