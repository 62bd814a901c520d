"""Upsert targets for streams: tables cut into hash buckets of their key.

A micro-batch rewrites only the buckets its keys fall in (dynamic partition
overwrite), so a batch costs in proportion to what it touches, and replaying
a batch writes the same buckets again with the same content.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surtidor.plans.warehouse import on_dates
from surtidor.functions.times import utc_date

BUCKET = "bucket"


def with_bucket(df: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """Add the hash bucket of ``keys`` (stable across runs and clusters)."""
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))


class BucketedTable:
    """A Parquet table partitioned by hash bucket, rewritten bucket by bucket."""

    def __init__(self, spark: SparkSession, path: str, schema, keys: list[str], buckets: int = 64):
        self.spark, self.path, self.keys, self.buckets = spark, path, keys, buckets
        self.schema = schema
        stored = spark.createDataFrame([], schema).withColumn(BUCKET, F.lit(None).cast("int"))
        stored.write.mode("ignore").partitionBy(BUCKET).parquet(path)
        self.stored_schema = stored.schema

    def read(self, with_bucket: bool = False) -> DataFrame:
        df = self.spark.read.schema(self.stored_schema).parquet(self.path)
        return df if with_bucket else df.drop(BUCKET)

    def rewrite(self, batch: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], staging: str) -> None:
        """Rewrite the buckets touched by ``batch`` with ``merge(stored rows, batch)``.

        ``merge`` gets the stored rows of the touched buckets and the batch
        (both with the bucket column) and returns the new rows of those buckets.
        The result is staged before the overwrite, since it reads the table.
        """
        # The micro-batch is written once, so its plan (and any state update
        # behind it) runs once however often it is read below.
        batch.write.mode("overwrite").parquet(f"{staging}-in")
        batch = with_bucket(self.spark.read.schema(batch.schema).parquet(f"{staging}-in"), self.keys, self.buckets)
        touched = batch.select(BUCKET).distinct()
        stored = self.read(with_bucket=True).join(touched, BUCKET, "left_semi")
        merged = merge(stored, batch)
        merged.write.mode("overwrite").parquet(staging)
        staged = self.spark.read.schema(merged.schema).parquet(staging)
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(self.path)


DATE = "capture_date"


class DatedTable:
    """A Parquet table partitioned by the UTC date of its ``ingestion_ts``.

    Upserts rewrite only the dates their rows fall on: for rows arriving in
    time order that is the newest day, whatever the length of history.
    """

    def __init__(self, spark: SparkSession, path: str, schema, keys: list[str]):
        self.spark, self.path, self.keys = spark, path, keys
        stored = spark.createDataFrame([], schema).withColumn(DATE, F.lit(None).cast("date"))
        stored.write.mode("ignore").partitionBy(DATE).parquet(path)
        self.stored_schema = stored.schema

    def read(self, with_date: bool = False) -> DataFrame:
        df = self.spark.read.schema(self.stored_schema).parquet(self.path)
        return df if with_date else df.drop(DATE)

    def on_dates_of(self, rows: DataFrame) -> DataFrame:
        """Stored rows on the dates ``rows`` fall on (partition pruning), with the date column."""
        dates = rows.select(utc_date("ingestion_ts").alias(DATE)).distinct()
        return on_dates(self.read(with_date=True), dates, DATE).select(*self.stored_schema.names)

    def upsert(self, rows: DataFrame, staging: str) -> None:
        """Replace stored rows with the same key by ``rows`` and add the new ones."""
        dated = rows.withColumn(DATE, utc_date("ingestion_ts"))
        kept = self.on_dates_of(rows).join(rows.select(*self.keys), self.keys, "left_anti")
        merged = kept.unionByName(dated.select(*kept.columns))
        self.replace(merged, staging)

    def replace(self, rows: DataFrame, staging: str) -> None:
        """Make ``rows`` (with the date column) all there is on the dates they fall on; they may read this table."""
        rows.write.mode("overwrite").parquet(staging)
        staged = self.spark.read.schema(rows.schema).parquet(staging)
        (
            staged.hint("rebalance", DATE)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(DATE)
            .parquet(self.path)
        )
