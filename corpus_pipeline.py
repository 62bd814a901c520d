"""Turn a folder of raw documents into a deduplicated, mixed and encoded training corpus.

Stages run in order. Each reads the documents that the stage before it kept, as
Parquet, and returns documents with the same columns; the last one adds piece ids.

Every stage reads null texts as empty. Rows that repeat or lack a ``doc_id`` are
documents of their own. An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surtidor.llm.curriculum import in_training_order, training_positions
from surtidor.llm.exact_dedup import exact_duplicates
from surtidor.llm.near_dedup import near_duplicates
from surtidor.llm.sentencepiece_codec import piece_ids, read_model
from surtidor.llm.tables import keyed_rows, stored
from surtidor.llm.toxicity import fitted_on, toxicity


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose row key is not among ``dropped`` (column id)."""
    keys = stored(dropped.select(F.col("id").alias("_dropped")), "dropped").hint("shuffle_hash")
    return rows.join(keys, rows["_row"] == keys["_dropped"], "left_anti").drop("_row")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below one half."""
    return docs.filter(toxicity(docs["text"], fitted_on(spark, docs, sf_dir, folds=None)) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the largest id, of every group of equal texts."""
    rows = keyed_rows(docs, F.asc_nulls_first("doc_id"))
    return _without(rows, exact_duplicates(rows, "_row").filter("id <> keep_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of every group of similar texts."""
    rows = keyed_rows(docs, F.asc_nulls_last("doc_id"))
    return _without(rows, near_duplicates(rows, "_row").filter("id <> component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and order documents as their source's weight over the training asks."""
    rows = keyed_rows(docs, F.asc_nulls_last("doc_id"))
    return in_training_order(rows, training_positions(rows, "_row"), "_row").drop("_row")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids of every text."""
    return docs.withColumn("piece_ids", piece_ids(F.coalesce(docs["text"], F.lit("")), read_model()))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
