"""Idempotent per-micro-batch tables for ``foreachBatch`` sinks.

A micro-batch may run twice: after a failure Structured Streaming replays the
epoch that was not recorded in its checkpoint. Each batch therefore writes its
output under ``<root>/<table>/epoch=N/attempt=<id>`` and then appends one
commit row to ``<root>/_commits``. Readers see only committed attempts, so a
replayed batch neither duplicates rows nor needs anything deleted: a
half-written attempt is simply never committed.

Spark numbers micro-batches per checkpoint, starting at 0 with each new one.
The tables count their own epochs, and a commit row also names the source and
its batch: only a batch that the same source committed before is skipped. One
stream writes to a root at a time.

What a stream remembers between batches is kept as state: tables cut into
parts by a hash of their key. A commit row lists the folder of every part, so a
batch reads and rewrites only the parts its own keys fall into, and the others
stay where an earlier batch wrote them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ATTEMPT = T.StructType([T.StructField("epoch", T.LongType()), T.StructField("attempt", T.StringType())])
_COMMITS = T.StructType([
    *_ATTEMPT.fields, T.StructField("source", T.StringType()), T.StructField("batch", T.LongType()),
    T.StructField("state", T.MapType(T.StringType(), T.StringType())),
])

#: Parts of a state table with a key. Fixed once a root is in use.
STATE_PARTS = 64
_WHOLE = 0


def _part_of(key: str):
    return F.pmod(F.hash(key), F.lit(STATE_PARTS))


def state_parts(df: DataFrame, key: str) -> set[int]:
    """The parts of a state table that the keys of ``df`` fall into."""
    return {r[0] for r in df.select(_part_of(key)).distinct().collect()}


class EpochTables:
    """Tables written one micro-batch at a time under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read_path(self, path: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).option("basePath", path).parquet(path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def commits(self) -> DataFrame:
        return self._read_path(f"{self.root}/_commits", _COMMITS)

    def next_epoch(self, source: str, batch: int) -> int | None:
        """The epoch to write ``source``'s micro-batch ``batch`` as; None when it was committed before."""
        own = (F.col("source") == source) & (F.col("batch") == batch)
        last, done = self.commits().agg(F.max("epoch"), F.count(F.when(own, 1))).first()
        return None if done else 0 if last is None else last + 1

    def read(self, name: str, schema: T.StructType, before: int | None = None, only_epoch: int | None = None) -> DataFrame:
        """Committed rows of ``name`` (optionally of epochs before ``before`` or of one epoch)."""
        full = T.StructType([*schema.fields, *_ATTEMPT.fields])
        rows = self._read_path(f"{self.root}/{name}", full)
        commits = self.commits()
        if before is not None:
            commits = commits.where(F.col("epoch") < before)
        if only_epoch is not None:
            commits = commits.where(F.col("epoch") == only_epoch)
        return rows.join(commits, ["epoch", "attempt"], "left_semi").select(*schema.fieldNames())

    def state_folders(self) -> dict[str, str]:
        """Where the last committed epoch left each part of each state table."""
        last = self.commits().orderBy(F.desc("epoch")).select("state").first()
        return dict(last.state) if last else {}

    def state(self, name: str, schema: T.StructType, parts: set[int] | None = None) -> DataFrame:
        """State table ``name`` as last committed: all of it, or only these ``parts``."""
        prefix = f"{name}/"
        folders = [
            f"{self.root}/{folder}" for part, folder in self.state_folders().items()
            if part.startswith(prefix) and (parts is None or int(part.removeprefix(prefix)) in parts)
        ]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def begin(self, epoch: int, source: str, batch: int) -> "EpochAttempt":
        return EpochAttempt(self, epoch, source, batch)


class EpochAttempt:
    """One attempt at writing an epoch's outputs; visible only after ``commit``."""

    def __init__(self, tables: EpochTables, epoch: int, source: str, batch: int):
        self.tables = tables
        self.epoch = epoch
        self.source = source
        self.batch = batch
        self.attempt = uuid.uuid4().hex
        self.state = tables.state_folders()

    def _folder(self, name: str) -> str:
        return f"{name}/epoch={self.epoch}/attempt={self.attempt}"

    def _path(self, name: str) -> str:
        return f"{self.tables.root}/{self._folder(name)}"

    def write(self, name: str, df: DataFrame) -> None:
        df.write.mode("errorifexists").parquet(self._path(name))

    def write_state(self, name: str, df: DataFrame, key: str | None = None, parts: set[int] | None = None) -> None:
        """Replace state table ``name``: all of it, or with a ``key`` only these ``parts``, into which all of ``df`` falls."""
        if key is None:
            self.write(name, df)
            self.state[f"{name}/{_WHOLE}"] = self._folder(name)
            return
        parted = df.withColumn("part_", _part_of(key)).repartition("part_")
        parted.write.mode("errorifexists").partitionBy("part_").parquet(self._path(name))
        kept = T.StructType([T.StructField("part_", T.IntegerType())])
        filled = {r[0] for r in self.tables._read_path(self._path(name), kept).distinct().collect()}
        for part in range(STATE_PARTS) if parts is None else parts:
            self.state.pop(f"{name}/{part}", None)
        self.state |= {f"{name}/{part}": f"{self._folder(name)}/part_={part}" for part in filled}

    def written(self, name: str, schema: T.StructType) -> DataFrame:
        """What this attempt wrote to ``name`` (visible to others only after commit)."""
        return self.tables.spark.read.schema(schema).parquet(self._path(name))

    def commit(self) -> None:
        row = self.tables.spark.createDataFrame([(self.epoch, self.attempt, self.source, self.batch, self.state)], _COMMITS)
        row.coalesce(1).write.mode("append").parquet(f"{self.tables.root}/_commits")
