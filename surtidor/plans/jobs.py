"""Jobs that write: each runs against a warehouse seeded from a folder of tables.

The given folder is only read. Each call opens a fresh warehouse root in the
shared folder of the cluster (``spark.checkpoint.dir``), seeded with the given
tables, runs the job's writes there and returns what the job wrote, read back
from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surtidor.operators import ingest as ing
from surtidor.operators import history, loads
from surtidor.operators.conform import conform_table as conform
from surtidor.operators.names import unified
from surtidor.plans import refresh as jobs
from surtidor.plans.warehouse import Warehouse
from surtidor.schemas import OTHER_SPELLINGS, SILVER_PRICES
from surtidor.session import run_dir
from surtidor.sources.tables import read_table

UTC = dt.timezone.utc
# Station columns that group and filter the rankings.
NAMES = ["rotulo", "municipio", "provincia", "ccaa"]
SEEDED = ("raw_captures", "station_registry", "price_history", "gold_stations", "etl_runs")


def open_warehouse(spark: SparkSession, root: str, job: str, seeded: tuple[str, ...] = SEEDED) -> Warehouse:
    """A fresh warehouse for one run of ``job``, seeded from the tables in ``root``."""
    return Warehouse(spark, run_dir(spark, job), seed=root, seeded=seeded)


def ingest_landed_captures(spark: SparkSession, root: str) -> DataFrame:
    """Whole ingestion: validate landed files, quarantine rejects, append new captures, log."""
    wh = open_warehouse(spark, root, "ingest")
    result = jobs.ingest_landed(wh, read_table(spark, root, "landed_docs"))
    return result.appended


def validate_captures(spark: SparkSession, root: str) -> DataFrame:
    """Accept or reject landed files; rejected files go to the quarantine with their reason."""
    wh = open_warehouse(spark, root, "validate", seeded=())
    validated = wh.stage(ing.validate_captures(read_table(spark, root, "landed_docs")), "validated")
    wh.append("quarantine", validated.filter(~F.col("accepted")).select("path", "run_id", "landed_at", "reason", "body"))
    return validated.select("path", "run_id", "accepted", "record_count", "reason")


def append_captures(spark: SparkSession, root: str) -> DataFrame:
    """Append landed captures with an unseen run id to RAW (no document check)."""
    wh = open_warehouse(spark, root, "append", seeded=("raw_captures",))
    incoming = ing.read_captures(read_table(spark, root, "landed_docs"))
    rows = incoming.select("ingestion_id", "ingestion_ts", F.lit(None).cast("bigint").alias("record_count"), "payload", "source_url", "landed_at", "path")
    new = wh.stage(ing.append_captures(wh.read("raw_captures"), rows), "appended")
    wh.append("raw_captures", new)
    return new


def ingestion_log(spark: SparkSession, root: str) -> DataFrame:
    """One outcome per landed file, appended to the ingestion log."""
    wh = open_warehouse(spark, root, "ingestion-log", seeded=("raw_captures",))
    validated = ing.validate_captures(read_table(spark, root, "landed_docs"))
    log = wh.stage(ing.ingestion_log(validated, wh.read("raw_captures")), "log")
    wh.append("ingestion_log", log)
    return log


def conform_table(spark: SparkSession, root: str) -> DataFrame:
    """SILVER prices cast to their declared schema, written only if no required column is NULL."""
    wh = open_warehouse(spark, root, "conform", seeded=())
    conformed = conform(read_table(spark, root, "price_history"), SILVER_PRICES, "price_history")
    path = f"{wh.root}/conformed/price_history"
    conformed.write.mode("error").parquet(path)
    return spark.read.schema(SILVER_PRICES).parquet(path)


def station_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Stations that appear, change or vanish between the captures of each source, written as a table of changes."""
    wh = open_warehouse(spark, root, "change-feed", seeded=("raw_captures",))
    items = wh.stage(history.capture_items(wh.read("raw_captures")), "items")
    wh.append("station_changes", history.station_changes(items))
    return wh.read("station_changes")


def unify_names(spark: SparkSession, root: str) -> DataFrame:
    """The station table with one spelling per brand, town, province and region, written anew."""
    wh = open_warehouse(spark, root, "unify-names", seeded=("station_registry",))
    return wh.stage(unified(wh.read("station_registry"), NAMES).select("ideess", *NAMES), "stations")


def load_stations(spark: SparkSession, root: str) -> DataFrame:
    """New RAW stations appended to the SILVER station table."""
    wh = open_warehouse(spark, root, "load-stations", seeded=("raw_captures", "station_registry"))
    new = wh.stage(loads.load_stations(wh.read("station_registry"), wh.read("raw_captures")), "new_stations")
    wh.append("station_registry", new)
    return new


def load_prices(spark: SparkSession, root: str) -> DataFrame:
    """New valid RAW prices appended to the SILVER price table."""
    wh = open_warehouse(spark, root, "load-prices", seeded=("raw_captures", "price_history"))
    new = wh.stage(loads.load_prices(wh.read("price_history"), wh.read("raw_captures")), "new_prices")
    wh.append("price_history", new)
    return new


def correct_prices(spark: SparkSession, root: str, now: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=UTC)) -> DataFrame:
    """Prices added or corrected once the second spelling of the diesel key is read, with what was stored before."""
    wh = open_warehouse(spark, root, "correct-prices", seeded=("raw_captures", "station_registry", "gold_stations", "etl_runs"))
    wh.append("price_history", read_table(spark, root, "price_history"))
    return jobs.correct_prices(wh, OTHER_SPELLINGS, now)


def merge_dim_station(spark: SparkSession, root: str) -> DataFrame:
    """Type-1 upsert of the GOLD station dimension from the SILVER station table."""
    wh = open_warehouse(spark, root, "merge-stations", seeded=("station_registry", "gold_stations"))
    merged, rejected = loads.merge_dim_station(wh.read("gold_stations"), wh.read("station_registry"))
    wh.report_rejects("merge_dim_station", rejected, ["ideess"])
    return wh.replace("gold_stations", merged)


def merge_dim_datetime(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    """GOLD time dimension built from the distinct SILVER capture times (insert only)."""
    wh = open_warehouse(spark, root, "merge-times", seeded=("price_history",))
    new = wh.stage(loads.merge_dim_datetime(wh.read("gold_datetimes"), wh.read("price_history"), zone), "times")
    wh.append("gold_datetimes", new)
    return wh.read("gold_datetimes")


def resolve_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    """SILVER prices with the surrogate keys of station, product and time."""
    return loads.resolve_fact_keys(read_table(spark, root, "price_history"), read_table(spark, root, "gold_stations"))


def merge_fact(spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2025, 11, 20, tzinfo=UTC)) -> DataFrame:
    """Upsert resolved prices into a fact table that holds older, offset prices.

    The stored facts stand in for an earlier load: the resolved rows before
    ``cutoff`` with 0.010 added to each price. The upsert then corrects those
    prices, inserts the later keys and rewrites only the affected dates.
    """
    wh = open_warehouse(spark, root, "merge-facts", seeded=("price_history", "gold_stations"))
    resolved = loads.resolve_fact_keys(wh.read("price_history"), wh.read("gold_stations"))
    older = resolved.filter(F.col("ingestion_ts") < F.lit(cutoff)).withColumn("price_eur_l", (F.col("price_eur_l") + F.lit(0.010).cast("decimal(4,3)")).cast("decimal(10,3)"))
    wh.overwrite_dates("gold_facts", older)
    jobs.merge_facts(wh, resolved)
    return wh.read("gold_facts")


def refresh_warehouse(spark: SparkSession, root: str, now: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=UTC)) -> DataFrame:
    """Whole refresh from RAW through SILVER to GOLD; returns the GOLD facts."""
    wh = open_warehouse(spark, root, "refresh")
    status = jobs.refresh(wh, now)
    if status != "OK":
        raise RuntimeError(status)
    return wh.read("gold_facts")


def refresh_etl_log(spark: SparkSession, root: str, now: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=UTC)) -> DataFrame:
    """The audit row a refresh appends, read back from the audit log."""
    wh = open_warehouse(spark, root, "refresh-log")
    jobs.refresh(wh, now)
    return wh.read_own("etl_runs")


def rebuild_gold_from_silver(spark: SparkSession, root: str) -> DataFrame:
    """GOLD star schema recreated from the SILVER tables alone; returns the facts."""
    wh = open_warehouse(spark, root, "rebuild", seeded=("station_registry", "price_history"))
    return jobs.rebuild_gold(wh)
