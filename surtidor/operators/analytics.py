"""Dashboard computations: the map, the trend line, rankings and extremes.

Inputs are SILVER price rows (ingestion_ts, ideess, product, price_eur_l) and
the SILVER station table. Means are exact: decimal sums divided once, so ties
between groups are real ties, and only the final value is turned into a double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surtidor.functions.keys import latest_cheapest_order
from surtidor.functions.text import exact_mean, mean_as_double
from surtidor.functions.times import utc_date
from surtidor.operators.series import observations, previous_values

STATION_ATTRIBUTES = ["rotulo", "municipio", "provincia", "ccaa", "lat", "lon"]


def price_mart(
    prices: DataFrame,
    stations: DataFrame,
    product: str | None = None,
    start=None,
    end=None,
    provincia: str | None = None,
    municipio: str | None = None,
    rotulo: str | None = None,
    ideess: str | None = None,
) -> DataFrame:
    """Prices joined back to station attributes and filtered like a dashboard view.

    A filter left as None is not applied; a set one matches exactly. The time
    range is ``[start, end)``. Price filters reach the Parquet scan; station
    filters are applied to the station side before the join. Rows without a
    station drop, a station with k rows gives k rows, duplicates stay.
    """
    p = prices.filter(F.col("price_eur_l").isNotNull())
    if product is not None:
        p = p.filter(F.col("product") == product)
    if start is not None:
        p = p.filter(F.col("ingestion_ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        p = p.filter(F.col("ingestion_ts") < F.lit(end).cast("timestamp"))
    if ideess is not None:
        p = p.filter(F.col("ideess") == ideess)
    s = stations.select("ideess", *STATION_ATTRIBUTES)
    for col, value in (("provincia", provincia), ("municipio", municipio), ("rotulo", rotulo)):
        if value is not None:
            s = s.filter(F.col(col) == value)
    return p.join(s, "ideess", "inner").select(
        "ingestion_ts", "ideess", "product", "price_eur_l", *STATION_ATTRIBUTES
    )


def station_coordinates(stations: DataFrame) -> DataFrame:
    """One coordinate pair per station id; NULL when its rows disagree.

    Several rows with the same coordinates still give them. A hash aggregate
    of the least and greatest pair, compared null-safely.
    """
    pair = F.struct("lat", "lon")
    agg = stations.groupBy("ideess").agg(F.min(pair).alias("lo"), F.max(pair).alias("hi"))
    same = F.col("lo").eqNullSafe(F.col("hi"))
    return agg.select(
        "ideess",
        F.when(same, F.col("lo.lat")).alias("lat"),
        F.when(same, F.col("lo.lon")).alias("lon"),
    )


def price_bands(current: DataFrame, stations: DataFrame) -> DataFrame:
    """Map data: current price, coordinates and a cheap / mid / expensive band.

    Bands are thirds of the product's [lo, hi] range of current prices, in
    exact decimals, a price on a boundary going to the higher band; a flat
    range is 'mid'. The per-product range is a tiny aggregate joined back
    (AQE broadcasts it from its measured size).
    """
    rng = current.groupBy("product").agg(F.min("price_eur_l").alias("lo"), F.max("price_eur_l").alias("hi"))
    p, lo, hi = F.col("price_eur_l"), F.col("lo"), F.col("hi")
    band = (
        F.when(hi == lo, "mid")
        .when(3 * (p - lo) < hi - lo, "cheap")
        .when(3 * (p - lo) < 2 * (hi - lo), "mid")
        .otherwise("expensive")
    )
    coords = station_coordinates(stations)
    return (
        current.join(rng, "product")
        .join(coords, "ideess", "left")
        .select("ideess", "product", "price_eur_l", "lat", "lon", band.alias("band"))
    )


def extreme_stations(current: DataFrame, stations: DataFrame, k: int = 5) -> DataFrame:
    """The k cheapest and k dearest series per product, ties by station id.

    ``row_number() <= k`` lets Spark cut each product to k rows inside every
    map task before the shuffle (window group limit), so a product with many
    stations never sends them all to one task.
    """
    coords = station_coordinates(stations)
    cheap = Window.partitionBy("product").orderBy(F.col("price_eur_l").asc(), F.col("ideess").asc())
    dear = Window.partitionBy("product").orderBy(F.col("price_eur_l").desc(), F.col("ideess").asc())
    base = current.select("product", "ideess", "price_eur_l")
    low = base.withColumn("rank", F.row_number().over(cheap)).filter(F.col("rank") <= k).withColumn("direction", F.lit("cheapest"))
    high = base.withColumn("rank", F.row_number().over(dear)).filter(F.col("rank") <= k).withColumn("direction", F.lit("dearest"))
    return (
        low.unionByName(high)
        .join(coords, "ideess", "left")
        .select("product", "direction", "rank", "ideess", "price_eur_l", "lat", "lon")
    )


def _trend(obs: DataFrame, groups: list[str], distinct_stations: bool) -> DataFrame:
    stations = F.count_distinct("ideess") if distinct_stations else F.count(F.lit(1))
    agg = obs.groupBy(*groups).agg(
        F.sum("price_eur_l").alias("_sum"),
        F.count("price_eur_l").alias("_n"),
        F.min("price_eur_l").alias("min_price"),
        F.max("price_eur_l").alias("max_price"),
        stations.alias("stations"),
    )
    return agg.withColumn("mean_price", mean_as_double(F.col("_sum"), F.col("_n"))).drop("_sum", "_n")


def price_trend(prices: DataFrame, last_days: int | None = None) -> DataFrame:
    """Mean, min, max and station count per product and capture time.

    ``last_days`` keeps captures later than the newest capture minus that many
    days (counted from the data, not the clock); the newest time is a scalar
    subquery, so the cut-off is a plain filter.
    Columns: product, ingestion_ts, mean_price, min_price, max_price, stations.
    """
    rows = prices
    if last_days is not None:
        valid = prices.filter(F.col("price_eur_l").isNotNull())
        newest = valid.select(F.max("ingestion_ts")).scalar()
        rows = prices.filter(F.col("ingestion_ts") > newest - F.make_interval(days=F.lit(last_days)))
    obs = observations(rows)
    # One observation per (ideess, product, time), so a row count is a station count.
    return _trend(obs, ["product", "ingestion_ts"], distinct_stations=False).select(
        "product", "ingestion_ts", "mean_price", "min_price", "max_price", "stations"
    )


def province_price_trend(prices: DataFrame, stations: DataFrame) -> DataFrame:
    """Trend per product, province and capture time.

    Each observation joins the station rows of its id (k rows count k times);
    ``stations`` counts distinct ids.
    """
    obs = observations(prices).join(stations.select("ideess", "provincia"), "ideess", "inner")
    return _trend(obs, ["product", "provincia", "ingestion_ts"], distinct_stations=True).select(
        "product", "provincia", "ingestion_ts", "mean_price", "min_price", "max_price", "stations"
    )


def _mean_aggs():
    # The exact decimal mean orders the groups; the double is for display.
    total, count = F.sum("price_eur_l"), F.count("price_eur_l")
    return [exact_mean(total, count).alias("_mean"), mean_as_double(total, count).alias("mean_price")]


def _ranked(agg: DataFrame, partition: list[str]) -> DataFrame:
    order = Window.partitionBy(*partition).orderBy(F.col("_mean").asc())
    return agg.withColumn("rank", F.rank().over(order)).drop("_mean")


def rank_prices(current: DataFrame, stations: DataFrame, by: list[str]) -> DataFrame:
    """Rank groups of stations (province, municipality, brand...) by mean current price.

    Current prices join the station rows of their id; groups compare text
    exactly and NULL is a group. ``rank`` is 1 plus the number of groups of
    the same product with a strictly lower exact mean.
    Columns: product, mean_price, stations, rank, then the ``by`` columns.
    """
    joined = current.join(stations.select("ideess", *by), "ideess", "inner")
    agg = joined.groupBy("product", *by).agg(*_mean_aggs(), F.count(F.lit(1)).alias("stations"))
    return _ranked(agg, ["product"]).select("product", "mean_price", "stations", "rank", *by)


def cross_filter_rankings(
    current: DataFrame,
    stations: DataFrame,
    selection: dict[str, str],
    dimensions: dict[str, list[str]],
) -> DataFrame:
    """Rankings recomputed inside a selection, as linked dashboard charts do.

    ``selection`` maps station columns to the exact values picked (for example
    ``{"provincia": "X"}``); ``dimensions`` names each ranking and its group
    columns. All rankings come from one grouping-sets aggregation (one shuffle),
    ranked per dimension and product.
    Columns: dimension, the union of the group columns, product, mean_price,
    stations, rank.
    """
    cols: list[str] = []
    for group in dimensions.values():
        cols.extend(c for c in group if c not in cols)
    s = stations.select("ideess", *cols, *[c for c in selection if c not in cols])
    for col, value in selection.items():
        s = s.filter(F.col(col) == value)
    joined = current.join(s, "ideess", "inner")
    sets = [[F.col("product"), *[F.col(c) for c in group]] for group in dimensions.values()]
    agg = joined.groupingSets(sets, "product", *cols).agg(
        *_mean_aggs(),
        F.count(F.lit(1)).alias("stations"),
        F.grouping_id().alias("_gid"),
    )
    labels: Column | None = None
    for name, group in dimensions.items():
        gid = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in group)
        labels = F.when(F.col("_gid") == gid, F.lit(name)) if labels is None else labels.when(F.col("_gid") == gid, F.lit(name))
    agg = agg.withColumn("dimension", labels).drop("_gid")
    return _ranked(agg, ["dimension", "product"]).select("dimension", *cols, "product", "mean_price", "stations", "rank")


def approx_price_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of current prices per product (p25, p50, p75).

    ``percentile_approx`` keeps a bounded sketch per product and merges
    sketches across tasks, so no product's prices are gathered in one place;
    the rank error is at most n / accuracy.
    """
    q = F.percentile_approx(F.col("price_eur_l").cast("double"), [0.25, 0.5, 0.75], accuracy).alias("q")
    return current.groupBy("product").agg(q).select(
        "product", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
    )


def approx_snapshot_summary(prices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count with HyperLogLog estimates of distinct captures and stations."""
    return prices.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.approx_count_distinct("ingestion_ts", rsd).cast("double").alias("captures"),
        F.approx_count_distinct("ideess", rsd).cast("double").alias("stations"),
    )




def trend_changes(trend: DataFrame) -> DataFrame:
    """Add the previous capture's mean price and the change to a price trend.

    Looked up in time buckets, so no task holds all capture times of a product.
    """
    means = previous_values(trend.select("product", "ingestion_ts", "mean_price"), "mean_price", keys=["product"])
    return means.select("product", "ingestion_ts", "mean_price", "prev_mean_price", (F.col("mean_price") - F.col("prev_mean_price")).alias("change"))


def stale_series(current: DataFrame, hours: int) -> DataFrame:
    """Series whose latest price is older than ``hours`` before the newest price time.

    Columns: ideess, product, price_eur_l, ingestion_ts, hours_behind.
    """
    newest = current.select(F.max("ingestion_ts")).scalar()
    behind = (F.unix_micros(newest) - F.unix_micros("ingestion_ts")) / F.lit(3_600_000_000)
    return current.withColumn("hours_behind", behind.cast("double")).filter(F.col("hours_behind") > hours).select(
        "ideess", "product", "price_eur_l", "ingestion_ts", "hours_behind"
    )


def price_dispersion(prices: DataFrame, stations: DataFrame) -> DataFrame:
    """Spread and standard deviation of prices per product, province and capture.

    Each observation joins the station rows of its id (k rows count k
    times). Columns: product, provincia, ingestion_ts, stations (distinct
    ids), spread (max - min, exact), stddev (population, double).
    """
    obs = observations(prices).join(stations.select("ideess", "provincia"), "ideess", "inner")
    return obs.groupBy("product", "provincia", "ingestion_ts").agg(
        F.count_distinct("ideess").alias("stations"),
        (F.max("price_eur_l") - F.min("price_eur_l")).alias("spread"),
        F.stddev_pop(F.col("price_eur_l").cast("double")).alias("stddev"),
    )


def brand_premium(prices: DataFrame, stations: DataFrame) -> DataFrame:
    """How much dearer each brand is than all stations of the same provinces, per product and UTC date.

    A station counts with its last price of the date, once for each of its
    station rows. Prices are summed per brand and province first, so the
    comparison with a province only handles one row per brand.
    Columns: product, price_date, rotulo, stations, mean_price, province_mean, premium.
    """
    dated = prices.filter(F.col("price_eur_l").isNotNull()).withColumn("price_date", utc_date("ingestion_ts"))
    closing = dated.groupBy("ideess", "product", "price_date").agg(F.max_by("price_eur_l", latest_cheapest_order("ingestion_ts", "price_eur_l")).alias("price"))
    joined = closing.join(stations.select("ideess", "rotulo", "provincia"), "ideess", "inner")
    sums = joined.groupBy("product", "price_date", "provincia", "rotulo").agg(F.sum("price").alias("total"), F.count("price").alias("n"))
    province = Window.partitionBy("product", "price_date", "provincia")
    around = sums.withColumn("around", F.col("n") * mean_as_double(F.sum("total").over(province), F.sum("n").over(province)))
    n = F.sum("n")
    brands = around.groupBy("product", "price_date", "rotulo").agg(
        n.alias("stations"), mean_as_double(F.sum("total"), n).alias("mean_price"), (F.sum("around") / n).alias("province_mean")
    )
    return brands.withColumn("premium", F.round(F.col("mean_price") - F.col("province_mean"), 9))
