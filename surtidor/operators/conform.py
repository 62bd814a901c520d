"""Conform a DataFrame to a declared table schema before it is written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_table(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Cast to the declared columns and types; fail on NULL in a required column.

    Extra columns are dropped and order follows the schema. The NULL check is
    a ``raise_error`` inside the projection, so the write that consumes this
    DataFrame fails in its tasks, before the job commits any file, and no
    extra pass over the data is needed.
    """
    cols = []
    for field in schema.fields:
        col = F.col(field.name).cast(field.dataType)
        if not field.nullable:
            message = F.lit(f"NULL in required column {table}.{field.name}")
            col = F.when(col.isNull(), F.raise_error(message).cast(field.dataType)).otherwise(col)
        cols.append(col.alias(field.name))
    return df.select(*cols)
