"""Streams over landed files, RAW captures and SILVER prices.

Every stream uses a file source with a declared schema and a checkpoint in
the shared folder, and a ``foreachBatch`` sink whose writes are idempotent:
inserts anti-join the stored keys and upserts rewrite whole buckets, so a
replayed batch after a restart adds nothing. No watermark is used: late
captures must still be loaded, and the targets hold the deduplication state.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surtidor.functions.keys import latest_cheapest_order
from surtidor.functions.times import utc_date
from surtidor.operators import loads, normalize, series
from surtidor.plans import refresh as jobs
from surtidor.plans.jobs import open_warehouse
from surtidor.plans.warehouse import Warehouse
from surtidor.schemas import SILVER_PRICES, TABLES
from surtidor.sources.landing import described, landing_stream
from surtidor.sources.tables import stream_path
from surtidor.streaming.sinks import BUCKET, BucketedTable, DatedTable

UTC = dt.timezone.utc


def run_stream(stream: DataFrame, checkpoint: str, handler, available_now: bool = True, interval: str | None = None):
    """Start a ``foreachBatch`` stream; with ``available_now`` drain the input and stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def tidied(wh: Warehouse, handler):
    """The handler, followed by deleting what it staged: a long-running stream leaves only its tables."""

    def handle(batch: DataFrame, epoch: int) -> None:
        handler(batch, epoch)
        wh.drop_staged()

    return handle


def table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table, in one file or many, read as a stream with its declared schema."""
    return spark.readStream.schema(TABLES[name]).parquet(stream_path(root, name))


# -- ingestion ---------------------------------------------------------------------------
def ingest_stream(wh: Warehouse, landed: DataFrame, checkpoint: str, available_now: bool = True, interval: str | None = None):
    """Append each new valid landed capture to RAW exactly once.

    Each batch is validated, rejects are quarantined, and captures whose id
    RAW already holds are skipped, so a batch replayed after a restart appends
    nothing. Of several files of one id, the first to land counts, in whatever
    batches they arrive.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        jobs.ingest_landed(wh, batch, revisable=True)

    return run_stream(landed, checkpoint, tidied(wh, handle), available_now, interval)


def stream_ingest_captures(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed files into RAW; returns every capture the stream appended."""
    wh = open_warehouse(spark, root, "stream-ingest", seeded=("raw_captures",))
    landed = landing_stream(spark, stream_path(root, "landed_docs"))
    ingest_stream(wh, landed, f"{wh.root}/_checkpoints/ingest")
    return wh.read_own("raw_captures")


def ingest_files_stream(wh: Warehouse, folder: str, runs: DataFrame, checkpoint: str, available_now: bool = True, max_files: int | None = None):
    """Append each new valid JSON capture file of a folder to RAW exactly once, as the caller's run list describes it.

    ``runs`` gives each ``file`` name its run_id, captured_at, source_url, landed_at and path (see
    :func:`surtidor.sources.landing.described`); file names and arrival order carry no meaning.
    """
    return ingest_stream(wh, described(landing_stream(wh.spark, folder, "text", max_files), runs), checkpoint, available_now)


# -- SILVER loads ------------------------------------------------------------------------
def load_prices_stream(wh: Warehouse, raw: DataFrame, checkpoint: str, available_now: bool = True, interval: str | None = None):
    """Append each new valid price key of arriving RAW captures to SILVER exactly once.

    Of several prices for a key, the first in the feed counts, in whatever order they arrive.

    Each batch is parsed once and checked only against the stored dates its
    prices fall on, so a batch costs in proportion to its own size.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        items = wh.stage(normalize.parsed_items(batch), f"items-{epoch}")
        jobs.append_new_prices(wh, items, revisable=True)

    return run_stream(raw, checkpoint, tidied(wh, handle), available_now, interval)


def stream_load_prices(spark: SparkSession, root: str) -> DataFrame:
    """Stream RAW captures into SILVER prices; returns every price the stream appended."""
    wh = open_warehouse(spark, root, "stream-prices", seeded=("price_history",))
    load_prices_stream(wh, table_stream(spark, root, "raw_captures"), f"{wh.root}/_checkpoints/prices")
    return wh.read_own("price_history")


def station_load_stream(wh: Warehouse, landed: DataFrame, checkpoint: str, available_now: bool = True, interval: str | None = None):
    """Ingest landed files into RAW and insert the stations first seen in each batch.

    SILVER stations are fed from the stored RAW rows with the batch's
    accepted ids, so a replayed batch inserts what a crashed attempt missed
    and nothing twice. Station attributes are frozen at first sight: a station
    already in the station table is never updated by a later batch.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        captures = jobs.ingest_landed(wh, batch).captures(wh)
        new = wh.stage(loads.load_stations(wh.read("station_registry"), captures), f"stations-{epoch}")
        wh.append("station_registry", new)

    return run_stream(landed, checkpoint, tidied(wh, handle), available_now, interval)


def stream_load_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed files into RAW and the stations they first show into SILVER.

    Returns the stations the stream inserted.
    """
    wh = open_warehouse(spark, root, "stream-stations", seeded=("station_registry",))
    landed = landing_stream(spark, stream_path(root, "landed_docs"))
    station_load_stream(wh, landed, f"{wh.root}/_checkpoints/stations")
    return wh.read_own("station_registry")


# -- current prices and changes -----------------------------------------------------------
CURRENT = T.StructType(
    [
        T.StructField("ideess", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("price_eur_l", SILVER_PRICES["price_eur_l"].dataType),
        T.StructField("ingestion_ts", T.TimestampType()),
    ]
)


def current_prices_stream(spark: SparkSession, prices: DataFrame, target: BucketedTable, checkpoint: str, available_now: bool = True):
    """Keep the current price of every series as rows stream in, late rows included.

    A streaming aggregation keeps, per series, the greatest (time, -price) in
    the state store; each batch's updated series are upserted into the target
    bucket by bucket. An older row never wins, so arrival order is irrelevant.
    """
    order = latest_cheapest_order("ingestion_ts", "price_eur_l")
    agg = (
        prices.filter(F.col("price_eur_l").isNotNull())
        .groupBy("ideess", "product")
        .agg(F.max_by("price_eur_l", order).alias("price_eur_l"), F.max("ingestion_ts").alias("ingestion_ts"))
    )
    staging = f"{checkpoint}-staging"

    def merge(stored: DataFrame, batch: DataFrame) -> DataFrame:
        kept = stored.join(batch.select("ideess", "product"), ["ideess", "product"], "left_anti")
        return kept.unionByName(batch.select(*stored.columns))

    def handle(batch: DataFrame, epoch: int) -> None:
        target.rewrite(batch, merge, f"{staging}/{epoch}-{uuid.uuid4().hex[:6]}")

    writer = agg.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_current_prices(spark: SparkSession, root: str) -> DataFrame:
    """Stream SILVER prices into a current-price table; returns the final table."""
    wh = open_warehouse(spark, root, "stream-current", seeded=())
    target = BucketedTable(spark, f"{wh.root}/serving/current_prices", CURRENT, ["ideess", "product"])
    current_prices_stream(spark, table_stream(spark, root, "price_history"), target, f"{wh.root}/_checkpoints/current")
    return target.read()


OBS = T.StructType(
    [
        T.StructField("ideess", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("ingestion_ts", T.TimestampType()),
        T.StructField("price_eur_l", SILVER_PRICES["price_eur_l"].dataType),
    ]
)

DAYS = T.StructType(
    [*OBS.fields, T.StructField("last_ts", T.TimestampType()), T.StructField("last_price", SILVER_PRICES["price_eur_l"].dataType), T.StructField("day", T.DateType())]
)

CHANGES = T.StructType(
    [
        *OBS.fields,
        T.StructField("prev_price", SILVER_PRICES["price_eur_l"].dataType),
        T.StructField("diff", T.DecimalType(11, 3)),
        T.StructField("direction", T.StringType()),
    ]
)


@dataclass
class ChangeStore:
    """State of the price-change stream.

    ``obs`` holds one observation per key, ``changes`` the change rows and
    ``days`` the first and last observation of every series and date, all
    partitioned by capture date; ``last`` holds the latest observation of
    every series, cut into hash buckets.
    """

    obs: DatedTable
    changes: DatedTable
    days: DatedTable
    last: BucketedTable

    @classmethod
    def at(cls, spark: SparkSession, root: str, buckets: int = 64) -> ChangeStore:
        return cls(
            DatedTable(spark, f"{root}/observations", OBS, KEY),
            DatedTable(spark, f"{root}/price_changes", CHANGES, KEY),
            DatedTable(spark, f"{root}/observed_days", DAYS, DAY),
            BucketedTable(spark, f"{root}/last_observation", OBS, series.SERIES, buckets),
        )


KEY = [*series.SERIES, "ingestion_ts"]
DAY = [*series.SERIES, "day"]


def observed_days(obs: DataFrame) -> DataFrame:
    """First (ingestion_ts, price_eur_l) and last observation of every series and UTC date."""
    cheapest_last = F.struct("ingestion_ts", (-F.col("price_eur_l")).alias("p"), "price_eur_l")
    days = obs.groupBy(*series.SERIES, utc_date("ingestion_ts").alias("day")).agg(F.min(F.struct("ingestion_ts", "price_eur_l")).alias("first"), F.max(cheapest_last).alias("last"))
    return days.select(*DAY, "first.*", F.col("last.ingestion_ts").alias("last_ts"), F.col("last.price_eur_l").alias("last_price"))


def _late_changes(store: ChangeStore, updates: DataFrame) -> DataFrame:
    """Changes on the dates of late ``updates``, and of the first observation after each of these dates.

    Observations are read on these dates only. What comes before and after them is known
    from the first and last observations of the series' other dates.
    """
    touched = updates.select(*series.SERIES, utc_date("ingestion_ts").alias("day")).distinct()
    stored = store.obs.on_dates_of(updates).withColumn("day", utc_date("ingestion_ts")).join(touched, DAY, "left_semi")
    merged = stored.select(*updates.columns).unionByName(updates).groupBy(*KEY).agg(F.min("price_eur_l").alias("price_eur_l"))
    others = store.days.read().join(touched.select(*series.SERIES).distinct(), series.SERIES, "left_semi").join(touched, DAY, "left_anti")
    days = others.withColumn("late", F.lit(False)).unionByName(observed_days(merged).withColumn("late", F.lit(True)))
    along = Window.partitionBy(*series.SERIES).orderBy("day")
    before = F.lag(F.struct(F.col("last_ts").alias("ingestion_ts"), F.col("last_price").alias("price_eur_l"))).over(along)
    after = F.lead(F.when(~F.col("late"), F.struct("ingestion_ts", "price_eur_l"))).over(along)
    beside = days.select(*series.SERIES, "late", before.alias("before"), after.alias("after")).filter("late")
    row = lambda side: beside.filter(F.col(side).isNotNull()).select(*series.SERIES, f"{side}.*")
    # Anchors only give the row after them its previous price, unless they directly follow a late date themselves.
    followers = row("after")
    anchors = row("before").join(merged.unionByName(followers).select(*KEY), KEY, "left_anti")
    known = merged.unionByName(followers.unionByName(anchors).select(*merged.columns))
    return series.changes_of(known).join(anchors.select(*KEY), KEY, "left_anti")


def price_changes_stream(spark: SparkSession, prices: DataFrame, store: ChangeStore, checkpoint: str, available_now: bool = True):
    """Maintain the change table as observations stream in, late ones placed by time.

    Per batch, only keys that are new or lower a stored price count. A
    series whose new rows all come after its last stored observation is
    extended from that observation alone, and its rows are upserted into the
    newest dates. A series with a late row is recomputed on that row's date
    alone, together with the first row after it (see :func:`_late_changes`).
    Writes go changes, then the summaries, then the observations, so a batch
    replayed after a crash at any point reaches the same tables.
    """
    staging = f"{checkpoint}-staging"

    def handle(batch: DataFrame, epoch: int) -> None:
        tag = f"{epoch}-{uuid.uuid4().hex[:6]}"

        def stage(df: DataFrame, name: str) -> DataFrame:
            path = f"{staging}/{name}-{tag}"
            df.write.mode("overwrite").parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        fresh = series.observations(batch)
        stored = store.obs.on_dates_of(fresh).select(*KEY, F.col("price_eur_l").alias("_old"))
        candidates = fresh.join(stored, KEY, "left")
        updates = stage(
            candidates.filter(F.col("_old").isNull() | (F.col("price_eur_l") < F.col("_old"))).select(*OBS.fieldNames()),
            "updates",
        )
        if updates.isEmpty():
            return
        last = store.last.read().select(*series.SERIES, F.col("ingestion_ts").alias("_last_ts"), F.col("price_eur_l").alias("_last_price"))
        kinds = stage(
            updates.groupBy(*series.SERIES)
            .agg(F.min("ingestion_ts").alias("_first_new"))
            .join(last, series.SERIES, "left")
            .withColumn("_late", F.coalesce(F.col("_first_new") <= F.col("_last_ts"), F.lit(False))),
            "kinds",
        )
        # Series extended in time order: the last stored observation anchors the first new row.
        in_order = kinds.filter(~F.col("_late"))
        anchors = in_order.filter(F.col("_last_ts").isNotNull()).select(
            *series.SERIES, F.col("_last_ts").alias("ingestion_ts"), F.col("_last_price").alias("price_eur_l")
        )
        extended = updates.join(in_order.select(*series.SERIES), series.SERIES, "left_semi").unionByName(anchors)
        appended = series.changes_of(extended).join(anchors.select(*KEY), KEY, "left_anti")
        late_updates = stage(updates.join(kinds.filter(F.col("_late")), series.SERIES, "left_semi"), "late")
        emitted = stage(appended.unionByName(_late_changes(store, late_updates)), "emitted")
        store.changes.upsert(emitted, f"{staging}/changes-{tag}")

        def newest(stored_last: DataFrame, batch_rows: DataFrame) -> DataFrame:
            both = stored_last.unionByName(batch_rows.select(*stored_last.columns))
            order = latest_cheapest_order("ingestion_ts", "price_eur_l")
            return both.groupBy(*series.SERIES, BUCKET).agg(
                F.max("ingestion_ts").alias("ingestion_ts"), F.max_by("price_eur_l", order).alias("price_eur_l")
            ).select(*series.SERIES, "ingestion_ts", "price_eur_l", BUCKET)

        store.last.rewrite(updates, newest, f"{staging}/last-{tag}")
        known = store.days.on_dates_of(updates)
        ends = known.select(*OBS.fieldNames()).unionByName(known.select(*series.SERIES, F.col("last_ts").alias("ingestion_ts"), F.col("last_price").alias("price_eur_l")))
        touched = updates.select(*series.SERIES, utc_date("ingestion_ts").alias("day")).distinct()
        days = observed_days(ends.unionByName(updates)).join(touched, DAY, "left_semi")
        store.days.upsert(stage(days, "days").select(*DAYS.fieldNames()), f"{staging}/observed-{tag}")
        store.obs.upsert(updates, f"{staging}/obs-{tag}")

    return run_stream(prices, checkpoint, handle, available_now)


def stream_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stream SILVER prices into a price-change table; returns the final table."""
    wh = open_warehouse(spark, root, "stream-changes", seeded=())
    store = ChangeStore.at(spark, f"{wh.root}/serving")
    price_changes_stream(spark, table_stream(spark, root, "price_history"), store, f"{wh.root}/_checkpoints/changes")
    return store.changes.read()


# -- whole refresh -------------------------------------------------------------------------
def refresh_stream(wh: Warehouse, landed: DataFrame, checkpoint: str, now: dt.datetime | None = None, available_now: bool = True, interval: str | None = None):
    """Load landed captures through RAW, SILVER and GOLD batch by batch.

    SILVER is fed from the stored RAW rows with the batch's accepted ids (not
    only the rows this attempt appended), so a batch replayed after a crash
    finishes what the crashed attempt started. A failed batch raises and is
    retried on restart; each batch appends one audit row.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        captures = jobs.ingest_landed(wh, batch).captures(wh)
        clock = now or dt.datetime.now(UTC)
        try:
            jobs.load_silver(wh, captures, revisable=True)
            jobs.refresh_gold(wh)
            wh.append("etl_runs", jobs.etl_row(wh, clock, "SUCCESS", f"stream batch {epoch}", True))
        except Exception as exc:
            wh.append("etl_runs", jobs.etl_row(wh, clock, "ERROR", f"{type(exc).__name__}: {exc}", False))
            raise

    return run_stream(landed, checkpoint, tidied(wh, handle), available_now, interval)


def stream_refresh(spark: SparkSession, root: str, now: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=UTC)) -> DataFrame:
    """Catch up RAW into SILVER and GOLD, then stream landed files through all layers.

    Returns the final GOLD facts.
    """
    wh = open_warehouse(spark, root, "stream-refresh")
    status = jobs.refresh(wh, now, revisable=True)
    if status != "OK":
        raise RuntimeError(status)
    landed = landing_stream(spark, stream_path(root, "landed_docs"))
    refresh_stream(wh, landed, f"{wh.root}/_checkpoints/refresh", now)
    return wh.read("gold_facts")
