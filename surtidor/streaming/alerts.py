"""Alerts on falling prices, kept right however late and in whatever order prices arrive."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from surtidor.functions.times import utc_date
from surtidor.operators.series import SERIES, observations
from surtidor.plans.jobs import open_warehouse
from surtidor.plans.warehouse import Warehouse
from surtidor.schemas import PRICE
from surtidor.sources.tables import read_table
from surtidor.streaming.jobs import DAY, KEY, OBS, run_stream, table_stream, tidied
from surtidor.streaming.sinks import DATE, DatedTable

ALERTS = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("provincia", T.StringType()),
        T.StructField("ingestion_ts", T.TimestampType()),
        T.StructField("low_price", PRICE),
        T.StructField("previous_low", PRICE),
        T.StructField("ideess", T.StringType()),
    ]
)
FALLS = pa.schema([("product", pa.string()), ("provincia", pa.string()), ("at", pa.int64()), ("low", pa.int64()), ("previous", pa.int64()), ("ideess", pa.string())])


def price_falls(events: Iterable[tuple[int, str, int]]) -> Iterator[tuple[int, int, int, str]]:
    """Times at which the lowest current price falls: (time, low, previous low, least station id that has it).

    ``events`` are (time, station, price) in time order; each sets that station's price from then on.
    """
    current: dict[str, int] = {}
    ranked: list[tuple[int, str]] = []
    low = None
    for at, changes in groupby(events, key=lambda e: e[0]):
        for _, station, price in changes:
            current[station] = price
            heappush(ranked, (price, station))
        while current[ranked[0][1]] != ranked[0][0]:
            heappop(ranked)
        price, station = ranked[0]
        if low is not None and price < low:
            yield at, price, low, station
        low = price


def _falls_of_a_day(day: pa.Table) -> pa.Table:
    """:func:`price_falls` of one product, province and date."""
    day = day.sort_by("at")
    events = zip(*[day.column(name).to_pylist() for name in ("at", "ideess", "price")], strict=True)
    group = {name: day.column(name)[0].as_py() for name in ("product", "provincia")}
    falls = [group | dict(zip(FALLS.names[2:], fall, strict=True)) for fall in price_falls(events)]
    return pa.Table.from_pylist(falls, FALLS)


@dataclass
class AlertStore:
    """State of the alert stream, each table partitioned by date.

    ``obs`` holds one observation per key, ``closes`` the last one of every series and
    date, and ``alerts`` the alerts, with one row of NULLs for each date that has been worked out.
    """

    obs: DatedTable
    closes: DatedTable
    alerts: DatedTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> AlertStore:
        return cls(DatedTable(spark, f"{root}/priced", OBS, KEY), DatedTable(spark, f"{root}/closes", OBS, KEY), DatedTable(spark, f"{root}/low_price_alerts", ALERTS, []))

    def read(self) -> DataFrame:
        """The alerts as they stand."""
        return self.alerts.read().filter(F.col("product").isNotNull())


def _alerts_on(store: AlertStore, held: DataFrame, homes: DataFrame, dates: DataFrame) -> DataFrame:
    """All alerts of some dates (column ingestion_ts: their midnights), with the row of NULLs of each.

    A date starts with the price each station last had before it, so every
    product, province and date is worked out on its own.
    """
    days = [row[0] for row in dates.select(utc_date("ingestion_ts")).collect()]
    carried = F.filter(F.array(*[F.lit(d) for d in days]), lambda d: (d > F.col("day")) & (F.col("next_day").isNull() | (d <= F.col("next_day"))))
    opening = held.select(*SERIES, "price_eur_l", F.explode(carried).alias("day"), F.lit(-(1 << 62)).alias("at"))
    during = store.obs.on_dates_of(dates).select(*SERIES, "price_eur_l", F.col(DATE).alias("day"), F.unix_micros("ingestion_ts").alias("at"))
    events = opening.unionByName(during).withColumn("price", (F.col("price_eur_l") * 1000).cast("bigint")).join(homes, "ideess")
    falls = events.select("product", "provincia", "day", "at", "ideess", "price").groupBy("product", "provincia", "day").applyInArrow(_falls_of_a_day, from_arrow_schema(FALLS))
    euros = lambda name: (F.col(name).cast("decimal(10,0)") / 1000).cast(PRICE)
    alerts = falls.select("product", "provincia", F.timestamp_micros("at").alias("ingestion_ts"), euros("low").alias("low_price"), euros("previous").alias("previous_low"), "ideess")
    return alerts.unionByName(dates, allowMissingColumns=True).withColumn(DATE, utc_date("ingestion_ts"))


def low_price_alerts_stream(wh: Warehouse, prices: DataFrame, stations: DataFrame, store: AlertStore, checkpoint: str, available_now: bool = True):
    """Write an alert whenever a province's lowest price of a fuel falls, and correct alerts that late prices prove wrong.

    A station keeps its last price above 0 even after it has vanished from the feed, and counts in every
    province that ``stations`` gives it. A new price can matter from its own date to the one
    of the next price of its series; only these dates are worked out again. Everything
    is derived from the stored observations, so a batch repeated after a crash ends in the same tables.
    """
    homes = stations.select("ideess", "provincia").distinct()

    def handle(batch: DataFrame, epoch: int) -> None:
        fresh = wh.stage(observations(batch.filter("price_eur_l > 0")), "fresh")
        if fresh.isEmpty():
            return
        known = store.obs.on_dates_of(fresh).drop(DATE).join(fresh.select(*KEY), KEY, "left_semi")
        least = fresh.unionByName(known.select(*fresh.columns)).groupBy(*KEY).agg(F.min("price_eur_l").alias("price_eur_l"))
        store.obs.upsert(wh.stage(least, "least"), wh.staging_path("priced"))
        seen = store.obs.on_dates_of(fresh).withColumn("day", utc_date("ingestion_ts"))
        closes = seen.groupBy(*DAY).agg(F.max_by("price_eur_l", "ingestion_ts").alias("price_eur_l"), F.max("ingestion_ts").alias("ingestion_ts"))
        store.closes.replace(closes.select(*OBS.names, F.col("day").alias(DATE)), wh.staging_path("closes"))

        along = Window.partitionBy(*SERIES).orderBy("day")
        days = store.closes.read(with_date=True).withColumnRenamed(DATE, "day")
        held = wh.stage(days.select(*SERIES, "price_eur_l", "day", F.lead("day").over(along).alias("next_day")), "held")
        touched = fresh.select(*SERIES, utc_date("ingestion_ts").alias("day")).distinct()
        newest = held.select(F.max("day")).scalar()
        reach = F.explode(F.sequence("day", F.coalesce("next_day", newest))).alias("day")
        dates = held.join(touched, DAY, "left_semi").select(reach).distinct()
        midnights = wh.stage(dates.select(F.timestamp_seconds(F.unix_date("day") * F.lit(86_400).cast("bigint")).alias("ingestion_ts")), "dates")
        store.alerts.replace(_alerts_on(store, held, homes, midnights), wh.staging_path("alerts"))

    return run_stream(prices, checkpoint, tidied(wh, handle), available_now)


def stream_low_price_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stream SILVER prices into a table of alerts on falling lows; returns the final table."""
    wh = open_warehouse(spark, root, "stream-alerts", seeded=())
    store = AlertStore.at(spark, f"{wh.root}/serving")
    low_price_alerts_stream(wh, table_stream(spark, root, "price_history"), read_table(spark, root, "station_registry"), store, f"{wh.root}/_checkpoints/alerts")
    return store.read()
