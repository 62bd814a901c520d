"""Read stored tables with their declared schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surtidor.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """The same location as a pattern, which file streams accept for one file and for a folder of files alike."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema.

    Giving the schema skips footer sampling for inference and fixes the
    column types the jobs rely on (exact decimals, UTC instants).
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))
