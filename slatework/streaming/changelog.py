"""A keyed table kept current by a streaming query.

Each micro-batch writes the rows of the keys it changed into its own folder,
``<path>/batch_id=<n>/``, replacing that folder if it exists. A replayed
batch after a restart (same id, same rows) therefore rewrites the same
folder: the table is exactly-once without a transactional sink. A key's
current rows are those of the latest batch that wrote it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..sources.store import read_or_empty


class ChangelogTable:
    """Rows keyed by ``key``, written per micro-batch, read as the latest rows per key."""

    def __init__(self, spark: SparkSession, path: str, key: list[str], schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.schema = schema

    def _log_schema(self) -> StructType:
        return StructType([*self.schema.fields, StructField("batch_id", LongType(), True)])

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Replace the folder of ``batch_id`` with these rows (idempotent on replay)."""
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(
            f"{self.path}/batch_id={int(batch_id)}"
        )

    def log(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, self._log_schema())

    def current(self) -> DataFrame:
        """Each key's rows from the latest batch that wrote the key.

        The latest batch per key is an aggregation (partial before the
        shuffle); the rows are then matched to it with a NULL-safe key join.
        """
        log = self.log()
        newest = log.groupBy(*self.key).agg(F.max("batch_id").alias("batch_id")).alias("n")
        cond = reduce(
            lambda a, b: a & b,
            [F.col(f"l.{k}").eqNullSafe(F.col(f"n.{k}")) for k in self.key]
            + [F.col("l.batch_id") == F.col("n.batch_id")],
        )
        return log.alias("l").join(newest, cond, "left_semi").select(*self.schema.fieldNames())
