"""Bounded training samples for the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwh.llm.byte_cnn import WINDOW

#: Windows taken of one document, evenly spread over it.
SPOTS = 4
_BUCKETS = 1_000_000


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring accuracy and never learned from: a fifth, by checksum of the id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def sample_windows(labelled: DataFrame, documents: int) -> tuple[np.ndarray, list]:
    """Byte windows and their labels from about ``documents`` rows of ``id, text, label``.

    Rows without text or label are skipped. The rest are drawn by a hash of the
    id, so the sample is the same on every run and its size doesn't depend on the table's. Only
    the windows leave the executors: at most 2 KB per document.
    """
    usable = labelled.where("text is not null and label is not null and id is not null")
    share = documents / max(usable.count(), 1)
    data = F.col("text").cast("binary")
    spare = F.greatest(F.octet_length("text") - WINDOW, F.lit(0))
    spots = [F.substring(data, F.floor(spare * i / (SPOTS - 1)).cast("int") + 1, F.lit(WINDOW)) for i in range(SPOTS)]
    rows = (
        usable.where(F.pmod(F.xxhash64("id"), F.lit(_BUCKETS)) < share * _BUCKETS)
        .select("id", "label", F.array_distinct(F.array(*spots)).alias("spots"))
        .collect()
    )
    rows.sort(key=lambda r: r.id)
    windows = [(bytes(s).ljust(WINDOW, b"\0"), r.label) for r in rows for s in r.spots]
    return np.frombuffer(b"".join(w for w, _ in windows), np.uint8).reshape(-1, WINDOW), [y for _, y in windows]
