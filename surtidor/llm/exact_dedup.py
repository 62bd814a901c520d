"""Exact duplicates of whole texts, combined in stages that no hot text can overload.

Copies are merged three times, each time comparing the full texts: within each
input task, then within salted digest groups, then across salts. A text copied
into a third of all rows thus reaches any task as a few merged rows. Digests
only route rows; two texts that share a digest stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surtidor.llm.tables import stored, table, whole_text

SALTS = 16


def sha256(text: Column) -> Column:
    """SHA-256 of the UTF-8 text as 32 bytes."""
    return F.unhex(F.sha2(text, 256))


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Group of equal texts for every row: id, digest, keep_id (largest id), group_size.

    Texts are equal when every character is; null counts as the empty text.
    A group without any id has a null ``keep_id``. Rows that repeat an id and
    text each count in ``group_size``. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text")).withColumn("digest", digest(F.col("text")))
    # The salt is the reading task's, so a task's own copies merge before the shuffle.
    salted = rows.withColumn("salt", F.spark_partition_id() % SALTS).groupBy("digest", "text", "salt").agg(F.max("id").alias("keep_id"), F.count("*").alias("n"))
    merged = salted.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("n"))
    winners = stored(merged.select("digest", F.sha2("text", 512).alias("check"), "keep_id", "n"), "winners")

    narrow = rows.select("id", "digest")
    shared = winners.groupBy("digest").count().filter("count > 1").select("digest")
    found = narrow.join(winners, "digest")
    if not shared.isEmpty():  # different texts with one digest: told apart by a second, longer digest
        found = rows.select("id", "digest", F.sha2("text", 512).alias("check")).join(winners, ["digest", "check"])
    return found.select("id", "digest", "keep_id", F.col("n").alias("group_size"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays, the number of copies and the text's SHA-256."""
    found = exact_duplicates(table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )
