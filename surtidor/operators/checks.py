"""Audit checks: counts, grain checks and referential checks.

Each check is a DataFrame, so it runs at the data's scale and can be written
out or asserted on. An empty result of a grain or key check means it holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surtidor.functions.payload import element_fields, list_size
from surtidor.functions.text import parse_decimal
from surtidor.operators.normalize import flatten_stations, list_items, station_sightings
from surtidor.schemas import ATTRIBUTE_KEYS, COORDINATE_KEYS, LIST_KEY, PRODUCTS


def capture_summary(raw: DataFrame) -> DataFrame:
    """Number of stored captures with the first and last capture time."""
    return raw.agg(
        F.count(F.lit(1)).alias("captures"),
        F.min("ingestion_ts").alias("first_ts"),
        F.max("ingestion_ts").alias("last_ts"),
    )


def capture_counts(raw: DataFrame, list_key: str = LIST_KEY) -> DataFrame:
    """Stored ``record_count`` beside the actual list length of every capture."""
    actual = list_size("payload", list_key)
    rc, ac = F.col("record_count"), F.col("actual_count")
    return raw.select("ingestion_id", "ingestion_ts", "record_count", actual.alias("actual_count")).withColumn(
        "mismatch", F.when(rc.isNotNull() & ac.isNotNull(), rc != ac)
    )


def rows_per_product(prices: DataFrame) -> DataFrame:
    """Row count per product value, duplicates included."""
    return prices.groupBy("product").agg(F.count(F.lit(1)).alias("rows"))


def snapshot_summary(prices: DataFrame) -> DataFrame:
    """Total rows with exact distinct counts of capture times and stations."""
    return prices.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("ingestion_ts").alias("captures"),
        F.count_distinct("ideess").alias("stations"),
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, one row per table (0 when empty)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def layer_status(layers: dict[str, tuple[DataFrame, str | None]]) -> DataFrame:
    """Row count and newest capture time per layer.

    ``layers`` maps a layer name to its table and the time column to take the
    maximum of (None for a table without time).
    """
    parts = []
    for name, (df, ts) in layers.items():
        latest = F.max(ts) if ts else F.lit(None).cast("timestamp")
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"), latest.alias("latest_ts")).select(F.lit(name).alias("layer"), "rows", "latest_ts"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(df: DataFrame, keys: list[str], value: str | None = None) -> DataFrame:
    """Grain check: key values held by more than one row.

    ``n`` is the row count of the key, identical rows included. With ``value``
    set, ``prices`` is the number of distinct non-NULL values of that column
    under the key (1 for a repeated row, 2 or more for conflicting rows).
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    if value is not None:
        aggs.append(F.count_distinct(value).alias("prices"))
    return df.groupBy(*keys).agg(*aggs).filter(F.col("n") > 1)


def duplicate_station_keys(checks: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Key values occurring in more than one row, for several (table, column) checks.

    Columns: table_name, key_column, key_value (as text), n.
    """
    parts = []
    for (table, column), df in checks.items():
        parts.append(
            df.filter(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("key_column"), F.col(column).cast("string").alias("key_value"), "n")
        )
    return reduce(DataFrame.unionByName, parts)


def orphan_keys(prices: DataFrame, stations: DataFrame, products: list[str] | None = None) -> DataFrame:
    """Price rows whose station is unknown or whose product is not a known one.

    One row per price row and broken reference (``missing`` is 'station' or
    'product'); a row breaking both appears twice.
    """
    names = products if products is not None else [p[1] for p in PRODUCTS]
    cols = ["ingestion_ts", "ideess", "product", "price_eur_l"]
    no_station = prices.join(stations.select("ideess").distinct(), "ideess", "left_anti").select(*cols, F.lit("station").alias("missing"))
    known = F.coalesce(F.col("product").isin(names), F.lit(False))
    no_product = prices.filter(~known).select(*cols, F.lit("product").alias("missing"))
    return no_station.unionByName(no_product)


def duplicate_listings(raw: DataFrame, list_key: str = LIST_KEY) -> DataFrame:
    """Stations listed more than once in one capture (same id and time)."""
    items = flatten_stations(raw, list_key).filter(F.col("ideess").isNotNull())
    return (
        items.groupBy("ingestion_id", "ingestion_ts", "ideess")
        .agg(F.count(F.lit(1)).alias("listings"))
        .filter(F.col("listings") > 1)
    )


def price_parse_failures(raw: DataFrame, list_key: str = LIST_KEY) -> DataFrame:
    """Count unreadable price texts per product and exact text.

    Missing keys, JSON null, blank strings and values other than strings are not
    failures; the text is reported untrimmed.
    """
    items = list_items(raw, list_key).select("element", element_fields("element", [p[2] for p in PRODUCTS]).alias("f"))
    f = F.col("f")
    rows = F.array(*[F.struct(F.lit(name).alias("product"), F.lit(key).alias("key"), f[key].alias("raw_value")) for _, name, key in PRODUCTS])
    texts = items.select("element", F.inline(rows))
    # Checked last, so only elements with an unreadable price are parsed again.
    is_string = F.schema_of_variant(F.from_json("element", "map<string,variant>")[F.col("key")]) == "STRING"
    failed = texts.filter(
        F.col("raw_value").isNotNull() & (F.btrim("raw_value", F.lit(" ")) != "") & parse_decimal("raw_value", 10, 3).isNull() & is_string
    )
    return failed.groupBy("product", "raw_value").agg(F.count(F.lit(1)).alias("occurrences"))


def station_attribute_conflicts(raw: DataFrame, list_key: str = LIST_KEY) -> DataFrame:
    """Stations whose attributes differ between sightings (rebrands, moves...).

    A version is a distinct attribute tuple, NULL equal to NULL. Two hash
    aggregates: versions per station first, then stations with more than one.
    """
    sightings = station_sightings(raw, list_key)
    version = [*ATTRIBUTE_KEYS, *COORDINATE_KEYS]
    per_version = sightings.groupBy("ideess", *version).agg(F.min("ingestion_ts").alias("f"), F.max("ingestion_ts").alias("l"))
    return (
        per_version.groupBy("ideess")
        .agg(F.count(F.lit(1)).alias("versions"), F.min("f").alias("first_ts"), F.max("l").alias("last_ts"))
        .filter(F.col("versions") > 1)
    )


def late_captures(candidates: DataFrame, raw: DataFrame) -> DataFrame:
    """Incoming captures older than the newest stored one.

    ``candidates`` are validated landed files not yet stored (run_id,
    ingestion_ts, landed_at, path). A load that only took captures newer than
    the newest stored time would lose these. ``lag_s`` is whole seconds from
    capture to landing, rounded down.
    """
    newest = raw.select(F.max("ingestion_ts")).scalar()
    lag = F.floor((F.unix_micros("landed_at") - F.unix_micros("ingestion_ts")) / F.lit(1_000_000)).cast("bigint")
    return candidates.filter(F.col("ingestion_ts") < newest).select("path", "run_id", "ingestion_ts", "landed_at", lag.alias("lag_s"))


__all__ = [
    "capture_counts",
    "capture_summary",
    "duplicate_keys",
    "duplicate_listings",
    "duplicate_station_keys",
    "late_captures",
    "layer_status",
    "orphan_keys",
    "price_parse_failures",
    "rows_per_product",
    "snapshot_summary",
    "station_attribute_conflicts",
    "table_counts",
]


def capture_gaps(raw: DataFrame, slot_hours: int = 3) -> DataFrame:
    """Capture slots with no stored capture, per endpoint.

    Slots are ``slot_hours`` wide and aligned to the epoch; each endpoint
    (``source_url``) is expected in every slot between its first and last
    capture. Rows without a capture id (connectivity tests) are not captures.
    The slot grid is generated per endpoint and grows with the time span, not
    with the number of stations. Columns: source_url, slot_start.
    """
    width = slot_hours * 3600
    slot = F.timestamp_seconds(F.floor(F.unix_seconds("ingestion_ts") / width) * width)
    seen = raw.filter(F.col("ingestion_id").isNotNull() & F.col("ingestion_ts").isNotNull()).select("source_url", slot.alias("slot_start"))
    span = seen.groupBy("source_url").agg(F.min("slot_start").alias("_lo"), F.max("slot_start").alias("_hi"))
    grid = span.select(
        "source_url",
        F.explode(F.sequence("_lo", "_hi", F.make_dt_interval(hours=F.lit(slot_hours)))).alias("slot_start"),
    )
    return grid.join(seen.distinct(), ["source_url", "slot_start"], "left_anti")


def reconcile_prices(raw: DataFrame, raw_prices: DataFrame, prices: DataFrame) -> DataFrame:
    """Per capture time of ``raw``, whether the stored prices are what its captures say.

    ``raw_prices`` are all readable prices of ``raw``. Keys are the stations and products of one
    time, each counted once: ``raw_keys`` and ``silver_keys`` per side, ``missing`` those only in the
    captures, ``extra`` those only stored, ``different`` those on both sides without a common price.
    """
    times = raw.select("ingestion_ts").distinct()
    key = ["ingestion_ts", "ideess", "product"]
    side = lambda rows, in_raw: rows.select(*key, "price_eur_l", F.lit(in_raw).alias("raw"), F.lit(not in_raw).alias("silver"))
    both = side(raw_prices, True).unionByName(side(prices.join(times, "ingestion_ts", "left_semi"), False))
    any_of = lambda *names: [F.bool_or(name).alias(name) for name in names]
    values = both.groupBy(*key, "price_eur_l").agg(*any_of("raw", "silver")).withColumn("common", F.col("raw") & F.col("silver"))
    keys = values.groupBy(*key).agg(*any_of("raw", "silver", "common"))
    counts = {"raw_keys": "raw", "silver_keys": "silver", "missing": "raw AND NOT silver", "extra": "silver AND NOT raw", "different": "raw AND silver AND NOT common"}
    found = keys.groupBy("ingestion_ts").agg(*[F.count_if(F.expr(when)).alias(name) for name, when in counts.items()])
    return times.join(found, "ingestion_ts", "left").na.fill(0, list(counts))
