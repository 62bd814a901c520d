"""Read-only reports over a folder of warehouse tables.

Every function takes a session and the folder holding the tables
(``<root>/<table>.parquet``) and returns a lazy DataFrame; parameters have the
defaults of the dashboard views they serve. Filters on prices are applied
before any aggregation so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surtidor.operators import analytics, checks, history, lookups, nearby, normalize, series
from surtidor.operators import ingest as ing
from surtidor.schemas import PRICE_COLUMNS, PRODUCTS
from surtidor.sources.tables import read_table

UTC = dt.timezone.utc


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _at(*parts: int) -> dt.datetime:
    return dt.datetime(*parts, tzinfo=UTC)


# -- RAW: the feed as stored ------------------------------------------------------------
def capture_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number of stored captures and their first and last capture time."""
    return checks.capture_summary(_t(spark, root, "raw_captures"))


def capture_counts(spark: SparkSession, root: str) -> DataFrame:
    """Recorded station count against the actual list length of every capture."""
    return checks.capture_counts(_t(spark, root, "raw_captures"))


def latest_sample(spark: SparkSession, root: str) -> DataFrame:
    """First station object of the newest capture, to eyeball the feed's shape."""
    return lookups.latest_sample(_t(spark, root, "raw_captures"))


def probe_field(spark: SparkSession, root: str, key: str = "Precio Gasoleo A", n: int = 20) -> DataFrame:
    """One key of the first station over the newest n captures, to check its spelling."""
    return lookups.probe_field(_t(spark, root, "raw_captures"), key, n)


def flatten_stations(spark: SparkSession, root: str) -> DataFrame:
    """One row per station-list element of every capture, with its JSON text."""
    return normalize.flatten_stations(_t(spark, root, "raw_captures"))


def extract_stations(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed station attributes of every element that has a station id."""
    return normalize.extract_stations(_t(spark, root, "raw_captures"))


def normalize_decimals(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates and prices of every element read as exact decimals."""
    return normalize.element_decimals(_t(spark, root, "raw_captures")).select(
        "ingestion_id", "ingestion_ts", "pos", "lat", "lon", *[PRICE_COLUMNS[p[1]] for p in PRODUCTS]
    )


def unpivot_prices(spark: SparkSession, root: str) -> DataFrame:
    """Three product rows per element, NULL prices kept."""
    return normalize.unpivot_prices(_t(spark, root, "raw_captures"))


def valid_prices(spark: SparkSession, root: str) -> DataFrame:
    """Element prices with both a station id and a readable price."""
    return normalize.valid_prices(normalize.unpivot_prices(_t(spark, root, "raw_captures")))


def dedupe_stations(spark: SparkSession, root: str) -> DataFrame:
    """One row per station seen in RAW, attributes as first seen."""
    from surtidor.operators.loads import raw_stations

    return raw_stations(_t(spark, root, "raw_captures"))


def assign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Stable 64-bit surrogate key of every station id."""
    ids = _t(spark, root, "station_registry").select("ideess").distinct()
    return normalize.assign_keys(ids, "ideess", "station_key")


def duplicate_listings(spark: SparkSession, root: str) -> DataFrame:
    """Stations listed more than once in one capture."""
    return checks.duplicate_listings(_t(spark, root, "raw_captures"))


def price_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Unreadable price texts per product and exact text."""
    return checks.price_parse_failures(_t(spark, root, "raw_captures"))


def station_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Stations whose attributes differ between captures (rebrands and the like)."""
    return checks.station_attribute_conflicts(_t(spark, root, "raw_captures"))


# -- Landed files --------------------------------------------------------------------------
def read_captures(spark: SparkSession, root: str) -> DataFrame:
    """Landed files as RAW-shaped rows, one per file, before validation."""
    return ing.read_captures(_t(spark, root, "landed_docs")).drop("landed_at")


def validate_captures_report(spark: SparkSession, root: str) -> DataFrame:
    """Accepted or rejected, with station count or reason, for every landed file."""
    return ing.validate_captures(_t(spark, root, "landed_docs")).select("path", "run_id", "accepted", "record_count", "reason")


def late_captures(spark: SparkSession, root: str) -> DataFrame:
    """Valid unseen landed captures older than the newest stored capture."""
    raw = _t(spark, root, "raw_captures")
    validated = ing.validate_captures(_t(spark, root, "landed_docs"))
    return checks.late_captures(ing.unseen_valid_files(validated, raw), raw)


# -- SILVER checks --------------------------------------------------------------------------
def rows_per_product(spark: SparkSession, root: str) -> DataFrame:
    """SILVER price rows per product."""
    return checks.rows_per_product(_t(spark, root, "price_history"))


def snapshot_summary(spark: SparkSession, root: str) -> DataFrame:
    """SILVER price rows with exact distinct capture and station counts."""
    return checks.snapshot_summary(_t(spark, root, "price_history"))


def approx_snapshot_summary(spark: SparkSession, root: str) -> DataFrame:
    """SILVER price rows with estimated distinct capture and station counts."""
    return analytics.approx_snapshot_summary(_t(spark, root, "price_history"))


STORED_TABLES = ["raw_captures", "landed_docs", "station_registry", "gold_stations", "price_history", "etl_runs"]


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each stored table."""
    return checks.table_counts({name: _t(spark, root, name) for name in STORED_TABLES})


def layer_status(spark: SparkSession, root: str) -> DataFrame:
    """Row count and newest capture time of RAW, SILVER and GOLD."""
    return checks.layer_status(
        {
            "RAW": (_t(spark, root, "raw_captures"), "ingestion_ts"),
            "SILVER": (_t(spark, root, "price_history"), "ingestion_ts"),
            "GOLD": (_t(spark, root, "gold_stations"), None),
        }
    )


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """SILVER price keys held by more than one row."""
    return checks.duplicate_keys(_t(spark, root, "price_history"), ["ingestion_ts", "ideess", "product"], "price_eur_l")


def duplicate_station_keys(spark: SparkSession, root: str) -> DataFrame:
    """Natural and surrogate station keys occurring more than once."""
    registry = _t(spark, root, "station_registry")
    gold = _t(spark, root, "gold_stations")
    return checks.duplicate_station_keys(
        {
            ("station_registry", "ideess"): registry,
            ("gold_stations", "ideess"): gold,
            ("gold_stations", "station_key"): gold,
        }
    )


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """SILVER price rows with an unknown station or product."""
    return checks.orphan_keys(_t(spark, root, "price_history"), _t(spark, root, "station_registry"))


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """Refresh runs, newest capture first, with a failure flag."""
    return lookups.run_history(_t(spark, root, "etl_runs"))


def stations_in(spark: SparkSession, root: str, municipio: str = "Villaclara") -> DataFrame:
    """Stations of one municipality by exact name."""
    return lookups.stations_in(_t(spark, root, "station_registry"), municipio)


# -- Price analytics ----------------------------------------------------------------------
def price_mart(
    spark: SparkSession,
    root: str,
    product: str | None = "Gasoleo A",
    start: dt.datetime | None = _at(2025, 11, 10),
    end: dt.datetime | None = _at(2025, 12, 1),
    provincia: str | None = None,
    municipio: str | None = None,
    rotulo: str | None = None,
    ideess: str | None = None,
) -> DataFrame:
    """Prices with station attributes, filtered like a dashboard view."""
    return analytics.price_mart(
        _t(spark, root, "price_history"), _t(spark, root, "station_registry"), product, start, end, provincia, municipio, rotulo, ideess
    )


def current_prices(spark: SparkSession, root: str) -> DataFrame:
    """Latest known price of every station and product."""
    return series.current_prices(_t(spark, root, "price_history")).select("ideess", "product", "price_eur_l", "ingestion_ts")


def current_prices_as_of(spark: SparkSession, root: str, as_of: dt.datetime = _at(2025, 11, 20)) -> DataFrame:
    """Price of every station and product as it stood at ``as_of``."""
    return series.current_prices(_t(spark, root, "price_history"), as_of).select("ideess", "product", "price_eur_l", "ingestion_ts")


def current_prices_latest_capture(spark: SparkSession, root: str) -> DataFrame:
    """Prices of the newest capture time only."""
    return series.latest_capture_prices(_t(spark, root, "price_history"))


def current_price_of_station(spark: SparkSession, root: str, ideess: str = "1001") -> DataFrame:
    """Current price of one station for each product it sells."""
    return lookups.current_price_of_station(_t(spark, root, "price_history"), ideess)


def station_history(spark: SparkSession, root: str, ideess: str = "1001") -> DataFrame:
    """One station's price rows by product and time."""
    return lookups.station_history(_t(spark, root, "price_history"), ideess).orderBy("product", "ingestion_ts")


def price_bands(spark: SparkSession, root: str) -> DataFrame:
    """Map data: current prices, coordinates and price bands."""
    current = series.current_prices(_t(spark, root, "price_history"))
    return analytics.price_bands(current, _t(spark, root, "station_registry"))


def extreme_stations(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k cheapest and k dearest stations per product."""
    current = series.current_prices(_t(spark, root, "price_history"))
    return analytics.extreme_stations(current, _t(spark, root, "station_registry"), k)


def price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean, min, max and station count per product and capture time."""
    return analytics.price_trend(_t(spark, root, "price_history"))


def price_trend_last_days(spark: SparkSession, root: str, last_days: int = 3) -> DataFrame:
    """Price trend over the last days before the newest capture."""
    return analytics.price_trend(_t(spark, root, "price_history"), last_days)


def province_price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Price trend per product and province."""
    return analytics.province_price_trend(_t(spark, root, "price_history"), _t(spark, root, "station_registry"))


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Previous price, difference and direction of every observation."""
    return series.price_changes(_t(spark, root, "price_history"))


def price_changes_only(spark: SparkSession, root: str) -> DataFrame:
    """Only the observations where the price went up or down."""
    return series.price_changes(_t(spark, root, "price_history")).filter(F.col("direction").isin("up", "down"))


def price_changes_in_range(
    spark: SparkSession, root: str, start: dt.datetime = _at(2025, 11, 15), end: dt.datetime = _at(2025, 11, 22)
) -> DataFrame:
    """Changes inside ``[start, end)``, each compared with the observation before it.

    Rows from ``end`` on cannot affect an earlier row's previous price, so
    they are cut at the scan; the range start is applied after the lag.
    """
    prices = _t(spark, root, "price_history").filter(F.col("ingestion_ts") < F.lit(end))
    changes = series.price_changes(prices)
    return changes.filter(F.col("ingestion_ts") >= F.lit(start))


def station_drill_through(spark: SparkSession, root: str, ideess: str = "1001", product: str = "Gasoleo A") -> DataFrame:
    """One station's product history with the change at every capture."""
    prices = _t(spark, root, "price_history").filter((F.col("ideess") == ideess) & (F.col("product") == product))
    return series.price_changes(prices)


def stable_periods(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of an unchanged price in every series."""
    return series.stable_periods(_t(spark, root, "price_history"))


def _current_with(spark: SparkSession, root: str, product: str | None = None) -> DataFrame:
    prices = _t(spark, root, "price_history")
    if product is not None:
        prices = prices.filter(F.col("product") == product)
    return series.current_prices(prices)


def rank_prices_province(spark: SparkSession, root: str) -> DataFrame:
    """Provinces ranked by mean current price per product."""
    return analytics.rank_prices(_current_with(spark, root), _t(spark, root, "station_registry"), ["provincia"])


def rank_prices_municipality(spark: SparkSession, root: str) -> DataFrame:
    """Municipalities, with their province, ranked by mean current price per product."""
    return analytics.rank_prices(_current_with(spark, root), _t(spark, root, "station_registry"), ["provincia", "municipio"])


def rank_prices_brand(spark: SparkSession, root: str) -> DataFrame:
    """Brands ranked by mean current price per product."""
    return analytics.rank_prices(_current_with(spark, root), _t(spark, root, "station_registry"), ["rotulo"])


def cheapest_diesel_provinces_now(spark: SparkSession, root: str, product: str = "Gasoleo A") -> DataFrame:
    """Which provinces have the cheapest diesel now: provinces by mean current price."""
    ranked = analytics.rank_prices(_current_with(spark, root, product), _t(spark, root, "station_registry"), ["provincia"])
    return ranked.select("provincia", "mean_price", "stations", "rank").orderBy("rank", "provincia")


def cross_filter_rankings(spark: SparkSession, root: str, provincia: str = "MARISMAL") -> DataFrame:
    """Municipality and brand rankings recomputed inside one province."""
    ranked = analytics.cross_filter_rankings(
        _current_with(spark, root),
        _t(spark, root, "station_registry"),
        {"provincia": provincia},
        {"municipio": ["municipio"], "rotulo": ["rotulo"]},
    )
    value = F.when(F.col("dimension") == "municipio", F.col("municipio")).otherwise(F.col("rotulo"))
    return ranked.select("dimension", value.alias("value"), "product", "mean_price", "stations", "rank")


def cross_filter_by_brand(spark: SparkSession, root: str, rotulo: str = "PETRONOVA") -> DataFrame:
    """Province and municipality rankings recomputed for one brand's stations."""
    return analytics.cross_filter_rankings(
        _current_with(spark, root),
        _t(spark, root, "station_registry"),
        {"rotulo": rotulo},
        {"provincia": ["provincia"], "municipio": ["provincia", "municipio"]},
    ).select("dimension", "provincia", "municipio", "product", "mean_price", "stations", "rank")


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of current prices per product."""
    return analytics.approx_price_quantiles(_current_with(spark, root))


def cross_filter_by_municipality(
    spark: SparkSession, root: str, provincia: str = "MARISMAL", municipio: str = "Villaclara"
) -> DataFrame:
    """Brand ranking recomputed inside one municipality (taken with its province).

    Starting the linked rankings from a municipality: municipality names
    repeat across provinces, so the selection names both.
    """
    return analytics.cross_filter_rankings(
        _current_with(spark, root),
        _t(spark, root, "station_registry"),
        {"provincia": provincia, "municipio": municipio},
        {"rotulo": ["rotulo"]},
    ).select("dimension", F.col("rotulo").alias("value"), "product", "mean_price", "stations", "rank")


def price_trend_changes(spark: SparkSession, root: str) -> DataFrame:
    """The trend line with its variation bars: mean price per product and capture,
    the previous capture's mean and the change between them."""
    return analytics.trend_changes(analytics.price_trend(_t(spark, root, "price_history")))


def stale_stations(spark: SparkSession, root: str, hours: int = 3) -> DataFrame:
    """Series whose current price is older than ``hours`` before the newest capture.

    With captures every three hours, the default flags series that missed the
    latest capture cycle.

    Their current price is a last known price, not a fresh one.
    """
    return analytics.stale_series(series.current_prices(_t(spark, root, "price_history")), hours)


def capture_gaps(spark: SparkSession, root: str, slot_hours: int = 3) -> DataFrame:
    """Three-hour capture slots with no stored capture, per endpoint."""
    return checks.capture_gaps(_t(spark, root, "raw_captures"), slot_hours)


def price_dispersion(spark: SparkSession, root: str) -> DataFrame:
    """Price spread and standard deviation per product, province and capture time."""
    return analytics.price_dispersion(_t(spark, root, "price_history"), _t(spark, root, "station_registry"))


def brand_price_premium(spark: SparkSession, root: str) -> DataFrame:
    """How much dearer each brand is than all stations of the same provinces, per product and date."""
    return analytics.brand_premium(_t(spark, root, "price_history"), _t(spark, root, "station_registry"))


def cheapest_nearby(spark: SparkSession, root: str, km: float = 20.0) -> DataFrame:
    """For every station and product, the cheapest station within ``km``."""
    return nearby.cheapest_within(series.current_prices(_t(spark, root, "price_history")), _t(spark, root, "station_registry"), km)


def price_change_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per station and product: price changes, days observed, changes per day and mean change size."""
    return series.change_frequency(series.price_changes(_t(spark, root, "price_history")))


# -- History --------------------------------------------------------------------------------
def station_versions(spark: SparkSession, root: str) -> DataFrame:
    """What every station was called and where it stood, with the times between which that held."""
    return history.station_versions(normalize.extract_stations(_t(spark, root, "raw_captures")))


def daily_station_prices(spark: SparkSession, root: str) -> DataFrame:
    """Low, high, closing and time-weighted mean price per station, product and day."""
    return history.daily_prices(_t(spark, root, "price_history"))


def price_index(spark: SparkSession, root: str) -> DataFrame:
    """Price level of each fuel day by day, whichever stations open, close or miss captures."""
    return history.price_index(_t(spark, root, "price_history"))


def reconcile_silver_with_raw(spark: SparkSession, root: str) -> DataFrame:
    """Lost, unexplained and differing SILVER prices per stored capture time."""
    raw = _t(spark, root, "raw_captures")
    return checks.reconcile_prices(raw, normalize.valid_prices(normalize.unpivot_prices(raw)), _t(spark, root, "price_history"))


def cheapest_refuel_times(spark: SparkSession, root: str, zone: str = "Europe/Madrid") -> DataFrame:
    """At which weekday and hour each fuel tends to be cheap, against every station's own level of the week."""
    return history.refuel_times(_t(spark, root, "price_history"), zone)


def forecast_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every station's price one day ahead, with the last week's forecasts beside what came."""
    return history.forecasts(_t(spark, root, "price_history"))
