"""The past at any day: what a station was, what it charged, and how price levels moved.

Every step that needs an order works on one row per day or per change: observations
are first reduced within their own day, so a series read every minute never reaches
one task as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surtidor.functions.keys import latest_cheapest_order
from surtidor.functions.payload import element_fields, list_elements
from surtidor.functions.text import parse_decimal, strip_spaces
from surtidor.functions.times import utc_date, wall_time
from surtidor.operators.series import SERIES, observations, previous_values
from surtidor.schemas import ATTRIBUTE_KEYS, ATTRIBUTES, LIST_KEY, PRICE_COLUMNS, PRODUCTS, STATION_ID_KEY

DAY_MICROS = 86_400_000_000


def station_versions(sightings: DataFrame, attributes: list[str] = ATTRIBUTES) -> DataFrame:
    """Versions of every station: maximal runs of equal attributes over its capture times.

    Several sightings at one time count once, with the least attributes (NULL first).
    ``valid_to`` is the start of the next version, NULL for the last, so versions of a
    station neither overlap nor leave gaps. Attributes that return start a new version.
    """
    seen = sightings.groupBy("ideess", "ingestion_ts").agg(F.min(F.struct(*attributes)).alias("was"))
    lagged = previous_values(seen, "was", "month", ["ideess"])
    starts = lagged.filter(~F.col("was").eqNullSafe(F.col("prev_was")))
    following = F.lead("ingestion_ts").over(Window.partitionBy("ideess").orderBy("ingestion_ts"))
    return starts.select("ideess", F.col("ingestion_ts").alias("valid_from"), following.alias("valid_to"), "was.*")


def daily_prices(prices: DataFrame) -> DataFrame:
    """Low, high, closing and time-weighted mean price of every series on each UTC date.

    A price holds until the next observation of its series, the last one until its date ends.
    Dates without an observation in between carry the price over. The time before a series'
    first observation does not count.
    """
    obs = observations(prices).withColumn("price_date", utc_date("ingestion_ts"))
    micros = F.pmod(F.unix_micros("ingestion_ts"), F.lit(DAY_MICROS))
    day = [*SERIES, "price_date"]
    until = F.lead("at", 1, DAY_MICROS).over(Window.partitionBy(*day).orderBy("at"))
    wide = "decimal(20,0)"
    held = obs.withColumn("at", micros).withColumn("time", (until - F.col("at")).cast(wide))
    own = held.groupBy(*day).agg(
        F.min("price_eur_l").alias("low"),
        F.max("price_eur_l").alias("high"),
        F.max_by("price_eur_l", "at").alias("close_price"),
        F.min("at").alias("opens"),
        F.sum(F.col("price_eur_l") * F.col("time")).alias("weight"),
        F.count(F.lit(1)).alias("observations"),
    )
    along = Window.partitionBy(*SERIES).orderBy("price_date")
    own = own.withColumn("before", F.lag("close_price").over(along)).withColumn("next_date", F.lead("price_date").over(along))
    # The previous close holds until the day's first observation, for no time if that is at midnight.
    carried = F.when(F.col("opens") > 0, F.col("before"))
    timed = F.when(F.col("before").isNull(), F.lit(DAY_MICROS) - F.col("opens")).otherwise(F.lit(DAY_MICROS))
    weight = F.col("weight") + F.coalesce(F.col("before") * F.col("opens").cast(wide), F.lit(0))
    observed = own.select(
        *day,
        F.least("low", carried).alias("low_price"),
        F.greatest("high", carried).alias("high_price"),
        "close_price",
        (weight.cast("double") / timed).alias("mean_price"),
        "observations",
    )
    gaps = own.filter(F.datediff("next_date", "price_date") > 1)
    dates = F.explode(F.sequence(F.date_add("price_date", 1), F.date_sub("next_date", 1))).alias("price_date")
    price = F.col("close_price")
    quiet = gaps.select(*SERIES, price, dates).select(
        *day, price.alias("low_price"), price.alias("high_price"), price, price.cast("double").alias("mean_price"), F.lit(0).cast("bigint").alias("observations")
    )
    return observed.unionByName(quiet)


def price_index(prices: DataFrame) -> DataFrame:
    """Price level per product and UTC date, 100 on the first date, from stations priced on both of two dates.

    A station's price of a date is its last one. Between a product's consecutive dates with
    prices, the level moves by the ratio of the summed prices of the stations that have both, so
    stations that open, close or miss a date never move it. Without such stations, or with a
    sum that is not above 0, the level stays.
    """
    dated = prices.filter(F.col("price_eur_l").isNotNull()).withColumn("price_date", utc_date("ingestion_ts"))
    last = dated.groupBy(*SERIES, "price_date").agg(F.max_by("price_eur_l", latest_cheapest_order("ingestion_ts", "price_eur_l")).alias("price"))
    along = Window.partitionBy(*SERIES).orderBy("price_date")
    pairs = last.withColumn("old_date", F.lag("price_date").over(along)).withColumn("old_price", F.lag("price").over(along))
    # Per product, the stations of a date by the date of their price before: one of these is the product's previous date.
    sums = pairs.groupBy("product", "price_date", "old_date").agg(F.count("old_price").alias("n"), F.sum("price").alias("now"), F.sum("old_price").alias("old"))
    dates = sums.groupBy("product", "price_date").agg(F.collect_list(F.struct("old_date", "n", "now", "old")).alias("groups"))
    calendar = Window.partitionBy("product").orderBy("price_date")
    dates = dates.withColumn("previous", F.lag("price_date").over(calendar))
    matched = F.get(F.filter("groups", lambda g: g["old_date"] == F.col("previous")), F.lit(0))
    moved = dates.withColumn("m", matched)
    ratio = F.when((F.col("m.now") > 0) & (F.col("m.old") > 0), F.col("m.now").cast("double") / F.col("m.old").cast("double")).otherwise(F.lit(1.0))
    level = F.product("ratio").over(calendar.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return moved.withColumn("ratio", ratio).select("product", "price_date", F.coalesce("m.n", F.lit(0)).cast("bigint").alias("matched"), (level * 100).alias("index_value"))


FEED_VALUES = ["rotulo", *PRICE_COLUMNS.values()]


def capture_items(raw: DataFrame, list_key: str = LIST_KEY) -> DataFrame:
    """Brand and prices of every listed item with its source and time; a capture with an empty list gives one row of NULLs."""
    items = raw.select("source_url", "ingestion_ts", list_elements("payload", list_key).alias("items")).filter(F.col("items").isNotNull())
    keys = [STATION_ID_KEY, ATTRIBUTE_KEYS["rotulo"], *[key for _, _, key in PRODUCTS]]
    fields = items.select("source_url", "ingestion_ts", F.explode_outer("items").alias("item")).withColumn("f", element_fields("item", keys))
    prices = [parse_decimal(F.col("f")[key], 10, 3).alias(PRICE_COLUMNS[name]) for _, name, key in PRODUCTS]
    return fields.select("source_url", "ingestion_ts", F.col("f")[STATION_ID_KEY].alias("ideess"), strip_spaces(F.col("f")[keys[1]]).alias("rotulo"), *prices)


def station_changes(items: DataFrame) -> DataFrame:
    """What each capture changes against the one before it from the same source: stations added, changed or removed.

    ``items`` (see :func:`capture_items`) is read twice, so it is best a written table. A station listed
    several times in a capture counts once, with the least values. Applying a source's rows in time order
    gives back each of its captures.
    """
    captures = items.select("source_url", "ingestion_ts").distinct()
    following = F.lead("ingestion_ts").over(Window.partitionBy("source_url").orderBy("ingestion_ts"))
    captures = captures.withColumn("next_ts", following)
    stations = items.filter(F.col("ideess").isNotNull()).groupBy("source_url", "ingestion_ts", "ideess").agg(F.min(F.struct(*FEED_VALUES)).alias("values"))
    # A station is news to its own capture and known to the next one; whatever meets there with equal values is no change.
    sides = F.inline(F.array(F.struct(F.col("ingestion_ts").alias("at"), F.lit(True).alias("is_new")), F.struct(F.col("next_ts").alias("at"), F.lit(False).alias("is_new"))))
    both = stations.join(captures, ["source_url", "ingestion_ts"]).select("source_url", "ideess", "values", sides).filter(F.col("at").isNotNull())
    side = lambda is_new: F.max(F.when(F.col("is_new") == is_new, F.col("values")))
    met = both.groupBy("source_url", "at", "ideess").agg(side(True).alias("new"), side(False).alias("old")).filter(~F.col("new").eqNullSafe(F.col("old")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return met.select("source_url", F.col("at").alias("ingestion_ts"), "ideess", change.alias("change"), *[F.col("new")[v].alias(v) for v in FEED_VALUES])


def refuel_times(prices: DataFrame, zone: str = "Europe/Madrid") -> DataFrame:
    """How far each fuel is above or below its stations' weekly mean, per weekday and hour in ``zone``.

    Prices above 0 are read at every full hour, each holding until the next of its series; the last
    one holds at its own time only. Only weeks (Monday to Sunday in the zone, which must be
    whole hours from UTC) with a reading at every full hour count. ``mean_diff`` is the mean of each
    reading minus the mean of its series' week.
    """
    hour = 3_600_000_000
    obs = observations(prices.filter("price_eur_l > 0")).withColumn("t", F.unix_micros("ingestion_ts"))
    # The last price up to each full hour: at most one row an hour, however often a station is read.
    hourly = obs.groupBy(*SERIES, F.ceil(F.col("t") / hour).alias("from_hour")).agg(F.max_by("price_eur_l", "t").alias("price"), F.max("t").alias("t"))
    until = F.lead("from_hour").over(Window.partitionBy(*SERIES).orderBy("from_hour")) - 1
    last = F.when(F.col("t") == F.col("from_hour") * hour, F.col("from_hour"))
    held = hourly.withColumn("to_hour", F.coalesce(until, last)).filter(F.col("to_hour").isNotNull())
    local = lambda h: wall_time(F.timestamp_seconds(h * 3600), zone)
    monday = lambda h: F.date_sub(F.next_day(F.to_date(local(h)), "Mon"), 7)
    # A price is cut where a week ends. Its hours are counted here, not listed: that is left for when equal spans are summed up.
    weeks = F.explode(F.sequence(monday(F.col("from_hour")), monday(F.col("to_hour")), F.expr("INTERVAL 7 DAYS"))).alias("week")
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    starts = lambda days: (F.convert_timezone(F.lit(zone), F.lit("UTC"), F.date_add("week", days).cast("timestamp_ntz")) - epoch).cast("interval hour").cast("bigint")
    cut = held.select(*SERIES, "price", "from_hour", "to_hour", weeks).withColumn("begins", starts(0)).withColumn("ends", starts(7))
    spans = cut.select(*SERIES, "price", "week", (F.col("ends") - F.col("begins")).alias("hours"), F.greatest("from_hour", "begins").alias("first"), F.least("to_hour", F.col("ends") - 1).alias("last"))
    # A week has an hour more or less when the clocks change.
    own_week = Window.partitionBy(*SERIES, "week")
    n = F.col("last") - F.col("first") + 1
    whole = spans.withColumn("count", F.sum(n).over(own_week)).withColumn("sum", F.sum(F.col("price") * n).over(own_week)).filter(F.col("count") == F.col("hours"))
    diff = F.col("price").cast("double") - F.col("sum").cast("double") / F.col("count")
    shared = whole.groupBy("product", "first", "last").agg(F.count(F.lit(1)).alias("n"), F.sum(diff).alias("diff"))
    hours = shared.select("product", "n", "diff", F.explode(F.sequence("first", "last")).alias("h"))
    found = hours.groupBy("product", (F.weekday(local(F.col("h"))) + 1).alias("weekday"), F.hour(local(F.col("h"))).alias("hour"))
    return found.agg(F.sum("n").alias("readings"), F.round(F.sum("diff") / F.sum("n"), 9).alias("mean_diff"))


def forecasts(prices: DataFrame, last_days: int = 7, glitch: float = 0.1) -> DataFrame:
    """Every series' price one day ahead, for the day after the newest observation and the ``last_days`` before it.

    Fuel prices of all stations drift together: a forecast is the series' last price plus the
    median change of its fuel over the day before, taken over all stations. A last price further
    than ``glitch`` from its own day's median is a slip of the feed, and that median stands for it.
    Nothing from the forecast date on is used; ``actual_price`` is only set beside it.
    """
    newest = prices.filter(F.col("price_eur_l").isNotNull()).select(utc_date(F.max("ingestion_ts"))).scalar()
    # The first forecast needs the two dates before it. The time bound skips files, the date is exact.
    recent = prices.filter(F.col("ingestion_ts") >= F.date_sub(newest, last_days + 2)).withColumn("day", utc_date("ingestion_ts"))
    obs = observations(recent.filter(F.col("day") >= F.date_sub(newest, last_days + 1)))
    days = obs.groupBy(*SERIES, utc_date("ingestion_ts").alias("day")).agg(F.max_by("price_eur_l", "ingestion_ts").alias("last_price"), F.median("price_eur_l").alias("middle"))
    along = Window.partitionBy(*SERIES).orderBy("day")
    beside = lambda step, days_on: F.when(F.lag("day", step).over(along) == F.date_add("day", days_on), F.lag("last_price", step).over(along))
    series = days.withColumn("before", beside(1, -1)).withColumn("actual_price", beside(-1, 1))
    drift = series.groupBy("product", "day").agg(F.median(F.col("last_price") - F.col("before")).alias("drift"))
    last = F.col("last_price").cast("double")
    level = F.when(F.abs(last - F.col("middle")) > glitch, F.col("middle")).otherwise(last)
    found = series.join(drift, ["product", "day"]).filter(F.col("day") >= F.date_sub(newest, last_days))
    return found.select(*SERIES, F.date_add("day", 1).alias("price_date"), "last_price", "actual_price", (level + F.coalesce("drift", F.lit(0.0))).alias("forecast"))
