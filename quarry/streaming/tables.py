"""Tables that streaming jobs publish after every micro-batch.

Structured Streaming numbers micro-batches 0, 1, 2, ... and, after a restart,
re-runs a batch that had not committed with the same id and the same input. Both
table kinds below are written only from ``(batch id, batch rows, earlier output)``,
so a re-run produces the same rows and never counts anything twice.

Nothing is ever overwritten or deleted: every attempt at a batch writes a new
folder ``.../attempt=<id>``, and once its files are complete a row
``(batch, attempt)`` is appended to ``<root>/_commits``. Readers use, for each batch,
the first committed attempt in attempt-id order; attempts that never committed
are ignored.

* ``SnapshotTable``: the complete keyed result after batch ``b``, derived from the
  snapshot of batch ``b-1`` and batch ``b``.
* ``BatchLog``: append-only rows, one folder per batch; "everything before ``b``"
  is a partition filter.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

_COMMITS_SCHEMA = "batch long, attempt string"


def _read_or_none(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def _new_attempt() -> str:
    # A letter first, so partition discovery always reads the value as text.
    return "a" + uuid.uuid4().hex


class _Committed:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def record(self, spark: SparkSession, batch_id: int, attempt: str) -> None:
        spark.createDataFrame([(batch_id, attempt)], _COMMITS_SCHEMA).write.mode("append").parquet(
            f"{self.root}/_commits"
        )

    def chosen(self, spark: SparkSession) -> DataFrame | None:
        """One committed attempt per batch (the smallest attempt id)."""
        commits = _read_or_none(spark, f"{self.root}/_commits", _COMMITS_SCHEMA)
        if commits is None:
            return None
        return commits.groupBy("batch").agg(F.min("attempt").alias("attempt"))


class SnapshotTable:
    def __init__(self, root: str, schema: StructType):
        self.root = root.rstrip("/")
        self.schema = schema
        self._commits = _Committed(self.root)

    def _path(self, batch_id: int, attempt: str) -> str:
        return f"{self.root}/v={batch_id}/attempt={attempt}"

    def _read(self, spark: SparkSession, batch_id: int | None) -> DataFrame:
        chosen = self._commits.chosen(spark)
        if chosen is not None:
            if batch_id is None:
                row = chosen.orderBy(F.col("batch").desc()).first()
            else:
                row = chosen.filter(F.col("batch") == batch_id).first()
            if row is not None:
                return spark.read.schema(self.schema).parquet(self._path(row["batch"], row["attempt"]))
        return spark.createDataFrame([], self.schema)

    def previous(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The snapshot published by the batch before ``batch_id`` (empty before the first)."""
        if batch_id <= 0:
            return spark.createDataFrame([], self.schema)
        return self._read(spark, batch_id - 1)

    def publish(self, df: DataFrame, batch_id: int) -> None:
        attempt = _new_attempt()
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(self._path(batch_id, attempt))
        self._commits.record(df.sparkSession, batch_id, attempt)

    def latest(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, None)


class BatchLog:
    def __init__(self, root: str, schema: StructType):
        self.root = root.rstrip("/")
        self.schema = schema
        self._commits = _Committed(self.root)

    def write(self, df: DataFrame, batch_id: int) -> None:
        attempt = _new_attempt()
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(
            f"{self.root}/data/batch={batch_id}/attempt={attempt}"
        )
        self._commits.record(df.sparkSession, batch_id, attempt)

    def _committed_rows(self, spark: SparkSession) -> DataFrame | None:
        chosen = self._commits.chosen(spark)
        if chosen is None:
            return None
        # With the schema given, folders that a stopped attempt left half-written do no harm.
        folders = StructType([*self.schema, StructField("batch", LongType()), StructField("attempt", StringType())])
        data = spark.read.schema(folders).parquet(f"{self.root}/data")
        return data.join(chosen, ["batch", "attempt"], "left_semi")

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Rows written by committed batches earlier than ``batch_id``."""
        rows = self._committed_rows(spark)
        if rows is None:
            return spark.createDataFrame([], self.schema)
        return rows.filter(F.col("batch") < batch_id).select(*self.schema.fieldNames())

    def rows(self, spark: SparkSession) -> DataFrame:
        rows = self._committed_rows(spark)
        if rows is None:
            return spark.createDataFrame([], self.schema)
        return rows.select(*self.schema.fieldNames())
