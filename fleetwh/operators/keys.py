"""Null-safe grouping keys.

Windows and joins below group NULL keys together (a ride without a driver is
one group). Each nullable string key is encoded as two non-null columns, its
value with NULL as '' and a NULL flag, so plain equality joins keep the
partitioning a window already produced and no extra shuffle is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def encode_keys(df: DataFrame, keys: list[str], prefix: str = "_k") -> tuple[DataFrame, list[str]]:
    names: list[str] = []
    for i, k in enumerate(keys):
        v, n = f"{prefix}{i}v", f"{prefix}{i}n"
        df = df.withColumn(v, F.coalesce(F.col(k).cast("string"), F.lit(""))).withColumn(n, F.col(k).isNull())
        names += [v, n]
    return df, names
