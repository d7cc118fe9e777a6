"""Ordered work per key that no window expresses, such as taking from a queue."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

ROWS_AT_ONCE = 4096


def map_key_runs(df: DataFrame, n_keys: int, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """Apply ``function`` to each run of rows that agree in the first ``n_keys`` columns.

    ``df`` must be partitioned by these columns and sorted within partitions.
    The function gets an iterator over a run's rows as tuples and gives tuples
    of ``schema``. Rows stream through: a run is never held in memory, except for what the
    function keeps of it.
    """
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = (out for _, run in groupby(rows, lambda row: row[:n_keys]) for out in function(run))
        for some in batched(found, ROWS_AT_ONCE):
            columns = [pa.array(values, field.type) for values, field in zip(zip(*some), arrow)]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return df.mapInArrow(runs, schema)
