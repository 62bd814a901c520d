"""Spot checks and point lookups: samples of the feed, one station, one town."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surtidor.functions.payload import element_fields, list_elements
from surtidor.operators.series import current_prices
from surtidor.schemas import LIST_KEY


def _newest(raw: DataFrame, n: int) -> DataFrame:
    """The n newest captures, ties by id with NULL first.

    The cut-off time is found first from the time column alone; it comes back
    as one value and becomes a plain filter, so the Parquet reader skips every
    row group (and date partition) older than it and reads few payloads. The
    final top-n keeps only n rows per task (TakeOrderedAndProject).
    """
    order = [F.col("ingestion_ts").desc_nulls_last(), F.col("ingestion_id").asc_nulls_first()]
    times = raw.select("ingestion_ts").filter(F.col("ingestion_ts").isNotNull())
    cutoff, found = times.orderBy(F.col("ingestion_ts").desc()).limit(n).agg(F.min("ingestion_ts"), F.count(F.lit(1))).first()
    # With fewer than n timed rows, untimed rows also make the cut: no filter.
    recent = raw.filter(F.col("ingestion_ts") >= F.lit(cutoff)) if found == n else raw
    return recent.orderBy(*order).limit(n)


def latest_sample(raw: DataFrame, index: int = 0, list_key: str = LIST_KEY) -> DataFrame:
    """The list item at ``index`` of the newest capture, as JSON text (NULL if none)."""
    item = F.get(list_elements("payload", list_key), index)
    return _newest(raw, 1).select("ingestion_id", "ingestion_ts", item.alias("first_station"))


def probe_field(raw: DataFrame, key: str, n: int = 20, index: int = 0, list_key: str = LIST_KEY) -> DataFrame:
    """One key of the list item at ``index``, as text, over the newest n captures.

    Keys match exactly, so a capture spelling the key differently gives NULL.
    """
    item = F.get(list_elements("payload", list_key), index)
    return _newest(raw, n).select("ingestion_id", "ingestion_ts", element_fields(item, [key])[key].alias("value"))


def station_history(prices: DataFrame, ideess: str) -> DataFrame:
    """All price rows of one station (exact id), NULL prices and duplicates kept."""
    return prices.filter(F.col("ideess") == ideess).select("product", "ingestion_ts", "price_eur_l")


def current_price_of_station(prices: DataFrame, ideess: str) -> DataFrame:
    """Current price of one station for each product it sells."""
    one = prices.filter(F.col("ideess") == ideess)
    return current_prices(one).select("product", "price_eur_l", "ingestion_ts")


def stations_in(stations: DataFrame, municipio: str) -> DataFrame:
    """Station rows of one municipality by exact name (every province)."""
    return stations.filter(F.col("municipio") == municipio)


def run_history(etl_log: DataFrame) -> DataFrame:
    """Refresh runs, newest capture first, flagged when they failed."""
    failed = F.coalesce(F.col("status") == "ERROR", F.lit(False))
    return etl_log.withColumn("failed", failed).orderBy(
        F.col("ingestion_ts").desc_nulls_first(), F.col("log_id").desc()
    )


__all__ = ["current_price_of_station", "latest_sample", "probe_field", "run_history", "station_history", "stations_in"]
