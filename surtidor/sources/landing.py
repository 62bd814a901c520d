"""Landed capture files: a batch reader and a file-stream reader.

Files land in a folder, one JSON document per file. The batch reader turns a
folder of such files into rows shaped like the ``landed_docs`` table; the
stream reader does the same incrementally. A landing folder may also hold
Parquet files already in the ``landed_docs`` shape, which both readers accept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surtidor.schemas import LANDED_DOCS

# Run id and capture time embedded in a landed file name: capture_<yyyyMMddTHHmmss>_<run id>.json
_NAME = r"capture_(\d{8}T\d{6})_([0-9]+)\.json$"


def _from_text(files: DataFrame, source_url: str | None) -> DataFrame:
    path = F.col("_metadata.file_path")
    run_id = F.regexp_extract(path, _NAME, 2)
    stamp = F.regexp_extract(path, _NAME, 1)
    return files.select(
        path.alias("path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.when(run_id != "", run_id).alias("run_id"),
        F.when(stamp != "", F.to_timestamp(stamp, "yyyyMMdd'T'HHmmss")).alias("captured_at"),
        F.lit(source_url).cast("string").alias("source_url"),
        F.col("value").alias("body"),
    )


def landed_files(spark: SparkSession, path: str, source_url: str | None = None) -> DataFrame:
    """Read a folder of landed JSON files, one row per file (whole text).

    The run id and capture time come from the file name when it follows the
    ingester's naming; otherwise they are NULL and the arrival time stands in.
    """
    files = spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(path)
    return _from_text(files, source_url)


def described(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Landed JSON files with run id, times, source and path from the caller's run list instead of the file itself.

    ``runs`` has one row per ``file`` name (without folders) with the columns run_id, captured_at,
    source_url, landed_at and path. A file that the list lacks has no run id, so validation rejects it.
    """
    told = runs.select("file", *[F.col(c).alias(f"_{c}") for c in ("run_id", "captured_at", "source_url", "landed_at", "path")])
    listed = files.withColumn("file", F.element_at(F.split("path", "/"), -1)).join(told, "file", "left")
    return listed.select(
        F.coalesce("_path", "path").alias("path"),
        F.coalesce("_landed_at", "landed_at").alias("landed_at"),
        F.col("_run_id").alias("run_id"),
        F.col("_captured_at").alias("captured_at"),
        F.col("_source_url").alias("source_url"),
        "body",
    )


def landing_stream(spark: SparkSession, path: str, fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    """Stream a landing folder.

    ``fmt='parquet'`` reads files already in the ``landed_docs`` shape (with
    the declared schema); ``fmt='text'`` reads raw JSON files whole. ``max_files``
    limits the files per micro-batch.
    """
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fmt == "parquet":
        return reader.schema(LANDED_DOCS).parquet(path)
    files = reader.option("wholetext", True).text(path)
    return _from_text(files, None)
