"""Incremental loads and upserts between the layers.

``load_*`` return the rows to append to a SILVER table; ``merge_*`` return the
new state of a GOLD table (plus the rejected source keys). They are pure
DataFrame functions: the writers in :mod:`surtidor.plans.warehouse` apply
them. Every join is an equi-join on the natural key, and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surtidor.functions.keys import natural_key, time_key
from surtidor.functions.times import wall_time
from surtidor.operators.normalize import dedupe_stations, parsed_items, prices_of, sightings_of, valid_prices
from surtidor.schemas import ATTRIBUTES, COORDINATES, LIST_KEY, PRODUCTS, STATION_COLUMNS

PRICE_KEY = ["ingestion_ts", "ideess", "product"]
FACT_KEY = ["ideess", "product_key", "ingestion_ts"]
# Of several prices for one key, the least of these counts.
PRICE_PLACE = ["ingestion_id", "pos", "price_eur_l"]
STATION_VALUES = [*ATTRIBUTES, *COORDINATES]


def raw_stations(raw: DataFrame, list_key: str = LIST_KEY) -> DataFrame:
    """One row per station id seen in RAW, attributes from its first sighting."""
    return stations_of(parsed_items(raw, list_key))


def stations_of(items: DataFrame) -> DataFrame:
    """One row per station id of already parsed items, first sighting kept."""
    return dedupe_stations(sightings_of(items)).select(*STATION_COLUMNS)


def load_stations(target: DataFrame, raw: DataFrame, list_key: str = LIST_KEY) -> DataFrame:
    """RAW stations the station table lacks; existing stations are never updated."""
    return raw_stations(raw, list_key).join(target.select("ideess"), "ideess", "left_anti")


def raw_prices(raw: DataFrame, list_key: str = LIST_KEY) -> DataFrame:
    """Valid RAW prices, one per (ingestion_ts, ideess, product).

    A key listed several times keeps the row first by (ingestion_id, pos),
    chosen by a ``min`` over a struct in a partial, then a final aggregate.
    """
    return first_prices_of(parsed_items(raw, list_key))


def first_prices_of(items: DataFrame) -> DataFrame:
    """Valid prices of already parsed items, first per key by (ingestion_id, pos)."""
    return placed_prices_of(items).select(*PRICE_KEY, "price_eur_l")


def placed_prices_of(items: DataFrame) -> DataFrame:
    """As :func:`first_prices_of`, with the capture id and list position of each price."""
    prices = valid_prices(prices_of(items))
    return prices.groupBy(*PRICE_KEY).agg(F.min(F.struct(*PRICE_PLACE)).alias("_first")).select(*PRICE_KEY, "_first.*")


def load_prices(target: DataFrame, raw: DataFrame, list_key: str = LIST_KEY) -> DataFrame:
    """Valid RAW prices whose (ingestion_ts, ideess, product) is not stored yet.

    A stored price is never corrected. Late captures load like any other: the
    load never filters on the newest stored time.
    """
    return raw_prices(raw, list_key).join(target.select(*PRICE_KEY), PRICE_KEY, "left_anti")


def price_corrections(stored: DataFrame, right: DataFrame) -> DataFrame:
    """Keys of ``right`` (one row each) that ``stored`` lacks, repeats or holds with another price.

    Columns: the key, old_rows (stored rows, 0 for a new key), old_price (the smallest stored
    price, NULL for a new key) and new_price.
    """
    held = stored.groupBy(*PRICE_KEY).agg(F.count(F.lit(1)).alias("old_rows"), F.min("price_eur_l").alias("old_price"))
    both = right.select(*PRICE_KEY, F.col("price_eur_l").alias("new_price")).join(held, PRICE_KEY, "left")
    old_rows = F.coalesce("old_rows", F.lit(0))
    changed = both.filter((old_rows != 1) | ~F.col("old_price").eqNullSafe(F.col("new_price")))
    return changed.select(*PRICE_KEY, old_rows.alias("old_rows"), "old_price", "new_price")


def single_rows(source: DataFrame, key: list[str], values: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split source rows by key into (accepted, rejected).

    Accepted keys have exactly one row (its values kept); rejected keys have
    several and are returned with their row count ``n``. An upsert must not
    fan one key out into several target rows.
    """
    return split_by_count(counted_rows(source, key, values), key, values)


def counted_rows(source: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """One row per key with its number of source rows ``n`` and, where that is 1, the row's values."""
    # With one row per accepted key, the minimum of each column is that row's
    # value; per-column minimums keep numeric values in a hash aggregate.
    return source.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), *[F.min(v).alias(v) for v in values])


def split_by_count(grouped: DataFrame, key: list[str], values: list[str]) -> tuple[DataFrame, DataFrame]:
    """Counted rows (see :func:`counted_rows`) as (accepted, rejected), see :func:`single_rows`."""
    accepted = grouped.filter(F.col("n") == 1).select(*key, *values)
    rejected = grouped.filter(F.col("n") > 1).select(*key, "n")
    return accepted, rejected


def merge_dim_station(target: DataFrame, source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type-1 upsert of the GOLD station dimension on ``ideess``.

    A matched target row keeps its key and takes all seven source attributes,
    NULLs included; unmatched target rows stay; new ids get a key computed
    from the id. Source ids with several rows are rejected and change nothing.
    Returns (new target, rejected ids).
    """
    accepted, rejected = single_rows(source, ["ideess"], STATION_VALUES)
    src = accepted.select("ideess", F.lit(True).alias("_hit"), *[F.col(c).alias(f"_s_{c}") for c in STATION_VALUES])
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    updated = target.join(src, "ideess", "left").select(
        "station_key",
        "ideess",
        *[F.when(hit, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) for c in STATION_VALUES],
    )
    inserted = accepted.join(target.select("ideess"), "ideess", "left_anti").select(
        natural_key("ideess").alias("station_key"), "ideess", *STATION_VALUES
    )
    return updated.unionByName(inserted), rejected


def product_rows(spark, products: list[tuple[int, str, str]] = PRODUCTS) -> DataFrame:
    """The fixed product dimension rows (product_key, product)."""
    return spark.createDataFrame([(k, n) for k, n, _ in products], "product_key bigint, product string")


def merge_dim_product(target: DataFrame, products: DataFrame) -> DataFrame:
    """Products not yet in the dimension (matched on name); insert only."""
    return products.join(target.select("product"), "product", "left_anti").select("product_key", "product")


def datetime_rows(times: DataFrame, zone: str = "UTC") -> DataFrame:
    """Time-dimension rows for distinct instants, with parts in ``zone``.

    fecha is the local date, hora the local time as 'HH:mm:ss.SSSSSS', and
    dia, mes, ano the day, month and year. The key is the instant in epoch
    microseconds, so every instant has its own key in every run.
    """
    local = wall_time("ingestion_ts", zone)
    return times.select(
        time_key("ingestion_ts").alias("datetime_key"),
        "ingestion_ts",
        F.to_date(local).alias("fecha"),
        F.date_format(local, "HH:mm:ss.SSSSSS").alias("hora"),
        F.dayofmonth(local).alias("dia"),
        F.month(local).alias("mes"),
        F.year(local).alias("ano"),
    )


def merge_dim_datetime(target: DataFrame, prices: DataFrame, zone: str = "UTC") -> DataFrame:
    """Time-dimension rows for price capture times not yet in the target; insert only.

    Only times with a stored price get a row.
    """
    times = prices.select("ingestion_ts").filter(F.col("ingestion_ts").isNotNull()).distinct()
    new = times.join(target.select("ingestion_ts"), "ingestion_ts", "left_anti")
    return datetime_rows(new, zone)


def product_key(products: list[tuple[int, str, str]] = PRODUCTS):
    """Product name to product key as a literal map lookup (NULL for other products)."""
    pairs = [x for k, n, _ in products for x in (F.lit(n), F.lit(k).cast("bigint"))]
    return F.create_map(*pairs)[F.col("product")]


def resolve_fact_keys(prices: DataFrame, stations: DataFrame, products: list[tuple[int, str, str]] = PRODUCTS) -> DataFrame:
    """Natural keys to surrogate keys: station by join, product and time by rule.

    Rows without a price, a known product or a station drop; a station with k
    rows gives k rows; duplicates stay. The product key is a literal map and
    the time key a function of the instant, so only the station join shuffles
    (or is broadcast by AQE when the dimension is small).
    """
    p = prices.filter(F.col("price_eur_l").isNotNull()).withColumn("product_key", product_key(products)).filter(F.col("product_key").isNotNull())
    return p.join(stations.select("ideess", "station_key"), "ideess", "inner").select(
        "station_key",
        "product_key",
        time_key("ingestion_ts").alias("datetime_key"),
        "ideess",
        "ingestion_ts",
        "price_eur_l",
    )


FACT_COLUMNS = ["station_key", "product_key", "datetime_key", "ideess", "ingestion_ts", "price_eur_l"]
FACT_VALUES = ["station_key", "datetime_key", "price_eur_l"]


def merge_fact(target: DataFrame, facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert facts on (ideess, product_key, ingestion_ts); only the price changes.

    Source keys with several rows are rejected: their target rows stay and
    they are not inserted. Returns (new target, rejected keys).
    """
    accepted, rejected = single_rows(facts, FACT_KEY, FACT_VALUES)
    src = accepted.select(*FACT_KEY, F.lit(True).alias("_hit"), F.col("price_eur_l").alias("_price"))
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    updated = target.join(src, FACT_KEY, "left").select(
        *[F.when(hit, F.col("_price")).otherwise(F.col(c)).alias(c) if c == "price_eur_l" else F.col(c) for c in FACT_COLUMNS]
    )
    inserted = accepted.join(target.select(*FACT_KEY), FACT_KEY, "left_anti").select(*FACT_COLUMNS)
    return updated.unionByName(inserted), rejected


def changed_fact_keys(target: DataFrame, facts: DataFrame) -> DataFrame:
    """Accepted source keys that insert a row or change a stored price."""
    accepted, _ = single_rows(facts, FACT_KEY, FACT_VALUES)
    return changed_facts(target, accepted).select(*FACT_KEY)


def changed_facts(target: DataFrame, accepted: DataFrame) -> DataFrame:
    """Accepted source rows that insert a row (``is_new``) or change a stored price.

    Only the capture dates of changed prices need rewriting; new rows are appended,
    and the rest of the fact table is left as it is.
    """
    stored = target.select(*FACT_KEY, F.col("price_eur_l").alias("_old"), F.lit(True).alias("_stored"))
    joined = accepted.join(stored, FACT_KEY, "left").filter(F.col("_old").isNull() | (F.col("price_eur_l") != F.col("_old")) | F.col("price_eur_l").isNull())
    return joined.select(*FACT_COLUMNS, F.col("_stored").isNull().alias("is_new"))
