"""One spelling for every name, whatever accents, case, spaces and punctuation it was typed with."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bare_name(text: str) -> str:
    """The letters and digits of a text, decomposed and without case."""
    return "".join(c for c in unicodedata.normalize("NFKD", text) if c.isalnum()).casefold()


def _bare(text: Column) -> Column:
    def bare(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else bare_name(t) for t in texts.to_pylist()], pa.string())

    bare.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(bare, "string")(text)


def spellings(rows: DataFrame, column: str) -> DataFrame:
    """Each text of a column with its name's most frequent spelling (the least of equally frequent ones): text, spelling.

    Spark has no Unicode decomposition of its own, so Python sees each distinct text once.
    Texts without any letter or digit are no names and are left out.
    """
    texts = rows.groupBy(F.col(column).alias("text")).agg(F.count(F.lit(1)).alias("n")).filter("text IS NOT NULL")
    named = texts.withColumn("name", _bare(F.col("text"))).filter("name <> ''")
    best = named.groupBy("name").agg(F.min(F.struct((-F.col("n")).alias("n"), "text")).alias("best"))
    return named.join(best, "name").select("text", F.col("best.text").alias("spelling"))


def unified(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The rows with every text of ``columns`` replaced by its name's most frequent spelling, each column on its own."""
    for column in columns:
        told = spellings(rows, column).select(F.col("text").alias("_text"), F.col("spelling").alias("_spelling"))
        rows = rows.join(told, F.col(column) == F.col("_text"), "left").withColumn(column, F.coalesce("_spelling", column)).drop("_text", "_spelling")
    return rows
