"""Price series: one (station, product) history ordered by capture time.

Order-dependent steps (previous price, runs of equal prices) are computed in
two levels so that no series, however hot, is sorted in one task: the series
is cut into time buckets, each bucket is ordered on its own, and the value that
crosses a bucket edge comes from a small per-bucket summary. The bucket size
bounds the work of one task by the polling rate, not by the length of history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surtidor.functions.keys import latest_cheapest_order
from surtidor.functions.text import mean_as_double
from surtidor.functions.times import utc_date
from surtidor.schemas import DIFF

SERIES = ["ideess", "product"]
DEFAULT_BUCKET = "day"


def observations(prices: DataFrame) -> DataFrame:
    """One observation per (ingestion_ts, ideess, product): NULL prices dropped,
    a key held by several rows counts once with its smallest price."""
    # Series keys are required columns; stating it keeps every branch of a
    # plan over the observations identical, so their shuffles are reused.
    keys_present = F.col("ideess").isNotNull() & F.col("product").isNotNull() & F.col("ingestion_ts").isNotNull()
    return (
        prices.filter(F.col("price_eur_l").isNotNull() & keys_present)
        .groupBy(*SERIES, "ingestion_ts")
        .agg(F.min("price_eur_l").alias("price_eur_l"))
    )


def current_prices(prices: DataFrame, as_of=None) -> DataFrame:
    """Latest known price of every series, with the capture time it comes from.

    ``as_of`` (a timestamp or None) limits the history to rows not after it.
    One hash aggregation: the price with the greatest "latest time, then
    smallest price" key (see :func:`latest_cheapest_order`), so no window and
    no second shuffle is needed, and the partial aggregate keeps a hot series
    from reaching one task whole.
    """
    rows = prices.filter(F.col("price_eur_l").isNotNull())
    if as_of is not None:
        rows = rows.filter(F.col("ingestion_ts") <= F.lit(as_of).cast("timestamp"))
    order = latest_cheapest_order("ingestion_ts", "price_eur_l")
    return rows.groupBy(*SERIES).agg(
        F.max_by("price_eur_l", order).alias("price_eur_l"),
        F.max("ingestion_ts").alias("ingestion_ts"),
    )


def latest_capture_prices(prices: DataFrame) -> DataFrame:
    """Prices of the newest capture time only; series absent from it are dropped."""
    rows = prices.filter(F.col("price_eur_l").isNotNull())
    newest = rows.select(F.max("ingestion_ts")).scalar()
    return (
        rows.filter(F.col("ingestion_ts") == newest)
        .groupBy(*SERIES, "ingestion_ts")
        .agg(F.min("price_eur_l").alias("price_eur_l"))
        .select(*SERIES, "price_eur_l", "ingestion_ts")
    )


def _bucket(ts: str, unit: str) -> Column:
    return F.date_trunc(unit, F.col(ts))


def previous_values(obs: DataFrame, value: str = "price_eur_l", bucket: str = DEFAULT_BUCKET, keys: list[str] = SERIES) -> DataFrame:
    """Add ``prev_<value>``: the value of the previous observation of the series.

    ``obs`` holds one row per (keys, ingestion_ts). The lag is taken inside
    each time bucket; the first row of a bucket takes the last value of the
    nearest earlier bucket, found by a lag over the per-bucket summaries.
    """
    part = [*keys, "_bucket"]
    framed = obs.withColumn("_bucket", _bucket("ingestion_ts", bucket))
    inner = Window.partitionBy(*part).orderBy("ingestion_ts")
    with_lag = framed.withColumn("_prev_in", F.lag(value).over(inner)).withColumn("_rn", F.row_number().over(inner))
    # Times are unique within a series, so the value at the latest time is well defined.
    summary = framed.groupBy(*part).agg(F.max_by(value, "ingestion_ts").alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    carry = summary.select(*part, F.lag("_last").over(across).alias("_carry"))
    joined = with_lag.join(carry, part, "left")
    prev = F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_prev_in"))
    return joined.withColumn(f"prev_{value}", prev).drop("_prev_in", "_rn", "_carry", "_bucket")


def price_changes(prices: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Previous price, signed difference and direction for every observation.

    The first observation of a series has NULL prev_price, diff and direction;
    gaps in time do not break a series.
    """
    obs = observations(prices)
    return changes_of(obs, bucket)


def changes_of(obs: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Change columns over observations that are already one per key."""
    lagged = previous_values(obs, "price_eur_l", bucket)
    diff = (F.col("price_eur_l") - F.col("prev_price_eur_l")).cast(DIFF)
    direction = F.when(diff > 0, "up").when(diff < 0, "down").when(diff == 0, "flat")
    return lagged.select(
        *SERIES,
        "ingestion_ts",
        "price_eur_l",
        F.col("prev_price_eur_l").alias("prev_price"),
        diff.alias("diff"),
        direction.alias("direction"),
    )


def stable_periods(prices: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Maximal runs of one price in every series.

    A run starts at the first observation and wherever the price differs from
    the previous one; gaps in time do not break it. Each row carries the start
    time of its run (the latest start not after it, found per bucket and
    carried across buckets), and runs are then plain hash aggregates.
    Columns: ideess, product, first_ts, last_ts, price_eur_l, observations.
    """
    obs = observations(prices)
    lagged = previous_values(obs, "price_eur_l", bucket)
    starts = lagged.withColumn(
        "_start",
        F.when(
            F.col("prev_price_eur_l").isNull() | (F.col("prev_price_eur_l") != F.col("price_eur_l")),
            F.col("ingestion_ts"),
        ),
    ).withColumn("_bucket", _bucket("ingestion_ts", bucket))
    part = [*SERIES, "_bucket"]
    inner = Window.partitionBy(*part).orderBy("ingestion_ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = starts.withColumn("_start_in", F.max("_start").over(inner))
    summary = starts.groupBy(*part).agg(F.max("_start").alias("_bucket_start"))
    across = Window.partitionBy(*SERIES).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*part, F.max("_bucket_start").over(across).alias("_carry"))
    runs = starts.join(carry, part, "left").withColumn("first_ts", F.coalesce("_start_in", "_carry"))
    return runs.groupBy(*SERIES, "first_ts").agg(
        F.max("ingestion_ts").alias("last_ts"),
        F.min("price_eur_l").alias("price_eur_l"),
        F.count(F.lit(1)).alias("observations"),
    ).select(*SERIES, "first_ts", "last_ts", "price_eur_l", "observations")


def change_frequency(changes: DataFrame) -> DataFrame:
    """How often and how much each series changes price.

    From change rows (see :func:`changes_of`): ``changes`` counts ups and
    downs, ``days`` the distinct UTC capture dates observed, ``changes_per_day``
    their ratio, and ``mean_abs_change`` the mean size of a change (NULL with
    no change). One hash aggregate per series.
    """
    moved = F.col("direction").isin("up", "down")
    day = utc_date("ingestion_ts")
    agg = changes.groupBy(*SERIES).agg(
        F.count(F.when(moved, 1)).alias("changes"),
        F.count_distinct(day).alias("days"),
        mean_as_double(F.sum(F.when(moved, F.abs(F.col("diff")))), F.count(F.when(moved, 1))).alias("mean_abs_change"),
    )
    return agg.withColumn("changes_per_day", F.col("changes") / F.col("days")).select(
        *SERIES, "changes", "days", "changes_per_day", "mean_abs_change"
    )
