"""Small helpers shared by the corpus operators: written intermediate tables and components."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surtidor.session import run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared folder and read it back.

    This cuts the lineage: losing an executor never repeats the work before it,
    and joins see the table's real size. The files belong to whoever owns the
    shared folder; results read them until they are consumed.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, 'llm')}/{label}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Within this, a finished write deletes its shuffle files at once instead of when the driver next collects garbage.

    A written table never needs them again, and several shuffles larger than the input would else fill the disks together.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table (one file or a folder of files) of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def whole_text(text: str) -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def keyed_rows(docs: DataFrame, order: Column) -> DataFrame:
    """Add ``_row``, a key of every single row that follows ``order`` of the ids.

    This is the id itself unless rows repeat or lack it; then numbered rows are written.
    """
    if docs.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1").isEmpty():
        return docs.withColumn("_row", F.col("doc_id"))
    # The place in the input spreads rows with one id over many tasks.
    placed = docs.withColumn("_at", F.monotonically_increasing_id()).orderBy(order, "_at").drop("_at")
    return stored(placed.withColumn("_row", F.monotonically_increasing_id()), "rows")


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """Connected components of undirected ``edges`` (a, b): columns node, root.

    ``root`` is the smallest node reachable. Alternates two steps that hang every
    node's larger, then smaller, neighbours below its least neighbour; a few
    rounds turn any component into a star, each round a hash join of narrow rows.
    """
    now = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    mark = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
        hung = both.filter("b > a").join(least, F.col("a") == F.col("k")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = hung.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), "m")
        below = hung.join(low, F.col("a") == F.col("k"))
        pairs = F.explode(F.array(F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
        now = stored(below.select(pairs.alias("e")).select("e.*").filter("a <> b").distinct(), "edges")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = seen
