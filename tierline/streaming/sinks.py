"""Streaming sinks.

``UpdateLog`` is an upsert table for update-mode queries without a transactional
table format: every micro-batch is written to a folder of its own, so a replayed batch
replaces itself instead of duplicating, and readers take, per key, the row of the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.session import path_exists


class UpdateLog:
    def __init__(self, path: str, keys: list[str]):
        self.path = path
        self.keys = keys

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The shuffle lets the batch's own tasks run in parallel, and the files hold whole keys.
        batch.repartition(*self.keys).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def current(self, spark: SparkSession, columns: list[str]) -> DataFrame:
        """One row per key: the values written by the latest batch (a map-side max per key)."""
        if not path_exists(spark, self.path):
            raise FileNotFoundError(self.path)
        log = spark.read.parquet(self.path)
        values = [c for c in columns if c not in self.keys]
        latest = log.groupBy(*self.keys).agg(F.max(F.struct("batch_id", *values)).alias("__l"))
        return latest.select(*self.keys, *[F.col(f"__l.{c}").alias(c) for c in values]).select(*columns)


class BatchLog:
    """What each micro-batch wrote, in a folder of its own; a batch that is run again replaces what it wrote before."""

    def __init__(self, path: str, schema: str):
        self.path = path
        self.schema = schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def rows(self, spark: SparkSession, first: int = 0, last: int | None = None) -> DataFrame:
        """The rows of some batches, all by default. A batch only sees earlier ones, so running it again gives the same."""
        schema = f"{self.schema}, batch_id bigint"
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(schema).parquet(self.path).filter(F.col("batch_id") >= first)
        return rows if last is None else rows.filter(F.col("batch_id") <= last)

    def latest(self, spark: SparkSession, key: str, last: int | None = None) -> DataFrame:
        """For each key, the rows of the last batch that wrote any for it."""
        rows = self.rows(spark, last=last)
        newest = rows.groupBy(key).agg(F.max("batch_id").alias("batch_id"))
        return rows.join(newest, [key, "batch_id"], "left_semi").drop("batch_id")
