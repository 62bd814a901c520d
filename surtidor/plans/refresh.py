"""Batch jobs that write the warehouse: ingestion, refresh and GOLD rebuild.

Each step reads the tables it needs, stages its result, and then writes, so a
step's output keeps its meaning after the write, and a rerun of any step after
a failure repairs rather than duplicates: inserts are anti-joins against the
stored keys, and upserts rewrite a table from its own state.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surtidor.operators import ingest as ing
from surtidor.functions.times import utc_date
from surtidor.operators import loads, normalize
from surtidor.plans.warehouse import PARTITION, Warehouse, on_dates
from surtidor.schemas import ETL_LOG, LIST_KEY, PRODUCTS, SILVER_PRICES

MESSAGE_LIMIT = 500


# Backlog entry saying that every SILVER price has been merged into the facts once.
RECONCILED = "reconciled"


@dataclass
class IngestResult:
    """What one ingestion wrote, read back from storage."""

    appended: DataFrame
    log: DataFrame
    quarantined: DataFrame
    validated: DataFrame

    def captures(self, wh: Warehouse) -> DataFrame:
        """The stored captures of the accepted files, read from these files' own capture dates alone.

        A run repeated after a crash finds what the crashed one stored.
        """
        files = self.validated.filter("accepted")
        stored = on_dates(wh.read("raw_captures", with_partition=True), files.select(utc_date("ingestion_ts").alias(PARTITION)))
        found = stored.drop(PARTITION).join(files.select(F.col("run_id").alias("ingestion_id")), "ingestion_id", "left_semi")
        # They lie in few files, one date beside the other; dealt out, their documents are parsed by all tasks.
        return found.repartition("ingestion_id")


def ingest_landed(wh: Warehouse, landed: DataFrame, list_key: str = LIST_KEY, revisable: bool = False) -> IngestResult:
    """Validate landed files, quarantine rejects, append unseen captures to RAW, log every file.

    The validated files are staged once (each body is parsed once). Outcomes
    and new captures are both computed against RAW before it is appended to.
    Running the job again on the same files appends nothing to RAW.

    With ``revisable``, files may arrive in any order: one that landed before the file a capture
    was taken from replaces it. Captures stored in any other way are never replaced. The log
    keeps each file's outcome on arrival.
    """
    # Many documents may arrive in one file, whose reader is a single task; dealt out, they are parsed by all.
    checked = ing.validate_captures(landed.repartition("path"), list_key)
    # Keep the cleaned document only for accepted files and the raw body only
    # for rejected ones, so each file is staged once.
    validated = wh.stage(
        checked.withColumn("document", F.when(F.col("accepted"), F.col("document")))
        .withColumn("body", F.when(~F.col("accepted"), F.col("body"))),
        "validated",
    )
    raw = wh.read("raw_captures")
    rejected = validated.filter(~F.col("accepted")).select("path", "run_id", "landed_at", "reason", "body")
    log = wh.stage(ing.ingestion_log(validated, raw), "ingestion_log")
    accepted = validated.filter("accepted")
    first = wh.stage(ing.first_files(accepted), "first_files")
    unstored = wh.stage(first.join(raw.select("ingestion_id"), "ingestion_id", "left_anti"), "new_files")
    new = wh.stage(ing.captures_of(accepted, unstored).select(*ing.RAW_COLUMNS), "new_captures")
    # Files seen before add no second entry. The log goes before RAW: a run repeated after a crash
    # between the two appends the captures that the log already calls appended.
    unseen = lambda rows, name: rows.join(wh.read(name).select("path"), "path", "left_anti").select(*rows.columns)
    wh.append("quarantine", wh.stage(unseen(rejected, "quarantine"), "new_rejects"))
    wh.append("ingestion_log", wh.stage(unseen(log, "ingestion_log"), "new_log"))
    if revisable:
        _revise_captures(wh, accepted, first, unstored)
    wh.append("raw_captures", new)
    return IngestResult(appended=new, log=log, quarantined=rejected, validated=validated)


def _revise_captures(wh: Warehouse, accepted: DataFrame, first: DataFrame, unstored: DataFrame) -> None:
    """Replace streamed captures by files that landed earlier, and remember which file each new one is from."""
    place = F.struct("landed_at", "path")
    held = wh.read("capture_places").groupBy("ingestion_id").agg(F.min(place).alias("held"))
    earlier = wh.stage(first.join(held, "ingestion_id").filter(place < F.col("held")).drop("held"), "earlier_files")
    if not earlier.isEmpty():
        wh.append("capture_revisions", wh.stage(ing.captures_of(accepted, earlier), "revisions"))
    wh.append("capture_places", unstored.unionByName(earlier))


def _same_capture(left_id, left_ts, right_id, right_ts):
    return left_id.eqNullSafe(right_id) & left_ts.eqNullSafe(right_ts)


def pending_captures(wh: Warehouse) -> DataFrame:
    """RAW captures the SILVER loads have not processed yet.

    Pending keys (capture id and time, compared null-safely) are those RAW holds
    more copies of than were loaded, found from those two columns alone. Payloads are then read only from the very
    dates of pending captures, so one late capture among new ones does not make
    a refresh read the history in between.
    """
    raw = wh.read("raw_captures", with_partition=True)
    loaded = wh.read("loaded_captures").groupBy(F.col("ingestion_id").alias("_lid"), F.col("ingestion_ts").alias("_lts")).agg(F.max("copies").alias("_loaded"))
    keys = raw.groupBy("ingestion_id", "ingestion_ts", PARTITION).agg(F.count(F.lit(1)).alias("copies"))
    both = keys.join(loaded, _same_capture(keys["ingestion_id"], keys["ingestion_ts"], loaded["_lid"], loaded["_lts"]), "left")
    unseen = both.filter(F.col("copies") > F.coalesce("_loaded", F.lit(0)))
    pending = wh.stage(unseen.select("ingestion_id", "ingestion_ts", PARTITION), "pending_keys")
    lo, hi, n = pending.agg(F.min("ingestion_ts"), F.max("ingestion_ts"), F.count(F.lit(1))).first()
    cols = [c for c in raw.columns if c != PARTITION]
    if n == 0:
        return raw.select(*cols).filter(F.lit(False))
    window = raw
    if lo is not None:
        # The time bounds, widened by a day, only skip row groups; the key match below keeps the result exact.
        day = dt.timedelta(days=1)
        in_time = F.col("ingestion_ts").between(F.lit(lo - day), F.lit(hi + day))
        in_days = F.col(PARTITION).isin([row[0] for row in pending.select(PARTITION).filter(F.col(PARTITION).isNotNull()).distinct().collect()])
        # Untimed rows sit in the NULL date partition; each filter stays pure
        # (partition column only, data column only) so both can be pushed.
        window = raw.filter(in_days | F.col(PARTITION).isNull()).filter(in_time | F.col("ingestion_ts").isNull())
    wanted = pending.select(F.col("ingestion_id").alias("_pid"), F.col("ingestion_ts").alias("_pts"))
    match = _same_capture(window["ingestion_id"], window["ingestion_ts"], wanted["_pid"], wanted["_pts"])
    return window.join(wanted, match, "left_semi").select(*cols)


def load_silver(wh: Warehouse, raw: DataFrame | None = None, list_key: str = LIST_KEY, revisable: bool = False) -> tuple[DataFrame, DataFrame]:
    """Append new stations and new prices from pending RAW captures (or the given RAW rows).

    The payloads are parsed once into the fields both loads need, and that
    result is staged, so the station and price loads never re-read the JSON.
    The processed capture ids are recorded last, so a failure before that
    point only makes the next run parse them again. ``revisable``: see
    :func:`append_new_prices`.
    """
    pending = pending_captures(wh) if raw is None else raw
    ids = wh.stage(pending.groupBy("ingestion_id", "ingestion_ts").agg(F.count(F.lit(1)).alias("copies")), "pending_ids")
    items = wh.stage(normalize.parsed_items(pending, list_key), "items")
    stations = append_new_stations(wh, items)
    prices = append_new_prices(wh, items, revisable)
    wh.append("loaded_captures", ids)
    return stations, prices


def append_new_stations(wh: Warehouse, items: DataFrame) -> DataFrame:
    """Append the stations of parsed items that SILVER lacks (first sighting kept)."""
    stations = wh.stage(loads.stations_of(items).join(wh.read("station_registry").select("ideess"), "ideess", "left_anti"), "new_stations")
    wh.append("station_registry", stations)
    return stations


def append_new_prices(wh: Warehouse, items: DataFrame, revisable: bool = False) -> DataFrame:
    """Append the valid prices of parsed items whose key SILVER lacks.

    New keys are checked only against the stored capture dates they fall on
    (partition pruning), and those dates enter the GOLD backlog before the
    prices are written, so GOLD never misses a loaded date.

    With ``revisable``, each price's place in the feed is kept, and a price that
    comes earlier in the feed but arrives later replaces it, so the result does
    not depend on how captures are split into loads. Prices stored in any other
    way are never corrected. Returns the appended prices.
    """
    candidates = wh.stage(loads.placed_prices_of(items), "price_candidates")
    dates = candidates.select(utc_date("ingestion_ts").alias(PARTITION)).distinct()
    stored = on_dates(wh.read("price_history", with_partition=True), dates)
    prices = wh.stage(candidates.join(stored.select(*loads.PRICE_KEY), loads.PRICE_KEY, "left_anti"), "new_prices")
    changed = prices
    if revisable:
        earlier = _earlier_prices(wh, candidates, dates)
        # Places go first: a load repeated after a crash finds them and still revises.
        wh.append("price_places", prices.unionByName(earlier))
        changed = prices.unionByName(earlier)
    new_dates = changed.select(utc_date("ingestion_ts").alias(PARTITION)).distinct()
    wh.append("gold_backlog", new_dates.select(F.lit("date").alias("kind"), F.date_format(PARTITION, "yyyy-MM-dd").alias("value")))
    wh.append("price_history", prices.select(*SILVER_PRICES.names))
    if revisable and not earlier.isEmpty():
        days = earlier.select(utc_date("ingestion_ts").alias(PARTITION)).distinct()
        own = on_dates(wh.read_own("price_history", with_partition=True), days).drop(PARTITION)
        kept = own.join(earlier.select(*loads.PRICE_KEY), loads.PRICE_KEY, "left_anti")
        wh.overwrite_dates("price_history", kept.unionByName(earlier.select(*kept.columns)))
    return prices.select(*SILVER_PRICES.names)


def _earlier_prices(wh: Warehouse, candidates: DataFrame, dates: DataFrame) -> DataFrame:
    """Candidates that come no later in the feed than the revisable price stored for their key."""
    places = on_dates(wh.read("price_places", with_partition=True), dates)
    # A batch brings few of the keys stored on its dates, so the others are left out before grouping.
    held = places.join(candidates.select(*loads.PRICE_KEY), loads.PRICE_KEY, "left_semi").groupBy(*loads.PRICE_KEY).agg(F.min(F.struct(*loads.PRICE_PLACE)).alias("_held"))
    stored = on_dates(wh.read_own("price_history", with_partition=True), dates).select(*loads.PRICE_KEY, F.col("price_eur_l").alias("_price"))
    place = F.struct(*loads.PRICE_PLACE)
    differs = (place < F.col("_held")) | ((place == F.col("_held")) & (F.col("price_eur_l") != F.col("_price")))
    found = candidates.join(held, loads.PRICE_KEY).join(stored, loads.PRICE_KEY).filter(differs)
    return wh.stage(found.select(*candidates.columns), "earlier_prices")


def merge_facts(wh: Warehouse, facts: DataFrame) -> DataFrame:
    """Upsert facts: append new keys, and rewrite only the capture dates on which a stored price changes.

    The source is grouped by key once, for accepted and rejected keys alike.
    Returns the rejected keys (several source rows for one fact key).
    """
    counted = wh.stage(loads.counted_rows(facts, loads.FACT_KEY, loads.FACT_VALUES), "facts")
    accepted, rejected = loads.split_by_count(counted, loads.FACT_KEY, loads.FACT_VALUES)
    target = wh.read("gold_facts", with_partition=True)
    # Only the stored dates the source touches can change (partition pruning).
    in_scope = on_dates(target, counted.select(utc_date("ingestion_ts").alias(PARTITION)))
    if in_scope.isEmpty():
        wh.append("gold_facts", accepted)
    else:
        changes = wh.stage(loads.changed_facts(in_scope, accepted).withColumn(PARTITION, utc_date("ingestion_ts")), "fact_changes")
        days = [row[0] for row in changes.filter(~F.col("is_new")).select(PARTITION).distinct().collect()]
        rewritten = F.col(PARTITION).isin(days)
        if days:
            # A key stored several times is found as often, but is one change.
            merged, _ = loads.merge_fact(target.filter(rewritten), changes.filter(rewritten).dropDuplicates(loads.FACT_KEY))
            wh.overwrite_dates("gold_facts", merged)
        wh.append("gold_facts", changes.filter(~rewritten))
    return wh.report_rejects("merge_fact", rejected, loads.FACT_KEY)


def scoped_prices(wh: Warehouse, backlog: DataFrame) -> DataFrame:
    """SILVER prices on backlog dates or of backlog stations (each row once).

    Two reads: the backlog dates prune the date partitions; only new stations
    look through the other dates, and only when there are any.
    """
    dates = backlog.filter(F.col("kind") == "date").select(F.to_date("value").alias(PARTITION)).distinct()
    ids = backlog.filter(F.col("kind") == "station").select(F.col("value").alias("ideess")).distinct()
    prices = wh.read("price_history", with_partition=True)
    found = on_dates(prices, dates)
    if not ids.isEmpty():
        found = found.unionByName(prices.join(dates, PARTITION, "left_anti").join(ids, "ideess", "left_semi").select(*found.columns))
    return found.drop(PARTITION)


def refresh_gold(wh: Warehouse, zone: str = "UTC", full: bool | None = None) -> None:
    """Upsert the GOLD station, product and time dimensions and the facts from SILVER.

    Facts are merged for the backlog only: capture dates that gained SILVER
    prices and stations new to GOLD, so a refresh costs in proportion to what
    changed. The backlog is cleared last; after a failure the next refresh
    merges it again. ``full`` reconciles every SILVER row: the default until one
    such merge has finished, which the backlog table records.
    """
    spark = wh.spark
    if full is None:
        full = wh.read("gold_backlog").filter(F.col("kind") == RECONCILED).isEmpty()
    target = wh.read("gold_stations")
    stations, rejected = loads.merge_dim_station(target, wh.read("station_registry"))
    stations = wh.stage(stations, "stations")
    new_ids = stations.select("ideess").distinct().join(target.select("ideess"), "ideess", "left_anti")
    wh.append("gold_backlog", new_ids.select(F.lit("station").alias("kind"), F.col("ideess").alias("value")))
    backlog = wh.stage(wh.read("gold_backlog").distinct(), "backlog")
    wh.replace("gold_stations", stations)
    wh.report_rejects("merge_dim_station", rejected, ["ideess"])
    products = loads.merge_dim_product(wh.read("gold_products"), loads.product_rows(spark, PRODUCTS))
    wh.append("gold_products", wh.stage(products, "new_products"))
    prices = wh.read("price_history") if full else scoped_prices(wh, backlog)
    times = loads.merge_dim_datetime(wh.read("gold_datetimes"), prices, zone)
    wh.append("gold_datetimes", wh.stage(times, "new_times"))
    facts = loads.resolve_fact_keys(prices, wh.read("gold_stations"))
    merge_facts(wh, facts)
    remaining = wh.read("gold_backlog").join(backlog, ["kind", "value"], "left_anti")
    done = spark.createDataFrame([(RECONCILED, "all")], remaining.schema)
    wh.replace("gold_backlog", remaining.filter(F.col("kind") != RECONCILED).unionByName(done))


def etl_row(wh: Warehouse, now: dt.datetime, status: str, message: str | None, with_counts: bool) -> DataFrame:
    """The audit row of a refresh: next run number, newest capture, layer totals."""
    spark = wh.spark
    last = wh.read("etl_runs").agg(F.max("log_id")).first()[0]
    raw = wh.read("raw_captures").agg(F.count(F.lit(1)), F.max("ingestion_ts")).first()
    counts = (None, None, None)
    if with_counts:
        counts = (raw[0], wh.read("price_history").count(), wh.read("gold_facts").count())
    row = ((last or 0) + 1, now, raw[1], *counts, status, (message or "")[:MESSAGE_LIMIT] or None)
    return spark.createDataFrame([row], ETL_LOG)


def refresh(wh: Warehouse, now: dt.datetime | None = None, zone: str = "UTC", list_key: str = LIST_KEY, fail_after_silver: bool = False, revisable: bool = False) -> str:
    """Refresh every layer from RAW and append one audit row.

    Returns 'OK', or 'ERROR: <message>' after logging an ERROR row with NULL
    counts. No transaction spans the steps; each is idempotent, so rerunning
    after an error repairs the tables. ``fail_after_silver`` injects a failure
    after the SILVER writes, to exercise that path. ``revisable``: see
    :func:`append_new_prices`.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    try:
        load_silver(wh, None, list_key, revisable)
        if fail_after_silver:
            raise RuntimeError("injected failure after the SILVER loads")
        refresh_gold(wh, zone)
        wh.append("etl_runs", etl_row(wh, now, "SUCCESS", "refresh complete", True))
        return "OK"
    except Exception as exc:
        message = f"{type(exc).__name__}: {exc}"
        wh.append("etl_runs", etl_row(wh, now, "ERROR", message, False))
        return f"ERROR: {message}"
    finally:
        wh.drop_staged()


def correct_prices(wh: Warehouse, spellings: dict[str, str], now: dt.datetime | None = None) -> DataFrame:
    """Bring the SILVER prices and GOLD facts in line with what RAW says; returns the changed keys.

    Loads never touch a stored price. When another spelling of a price key becomes known (see
    :func:`surtidor.operators.normalize.respelled_items`), this adds the prices that were missed, corrects
    differing ones and leaves one row of repeated ones. Stored keys that RAW does not know stay.

    Only dates with a change are rewritten. They enter the GOLD backlog first, so a run
    repeated after a crash still carries them to the facts; otherwise it only adds an audit row.
    """
    if "price_history" in wh.seeded:
        raise ValueError("the price table must be this warehouse's own to be corrected")
    now = now or dt.datetime.now(dt.timezone.utc)
    try:
        right = loads.first_prices_of(normalize.respelled_items(wh.read("raw_captures"), spellings))
        changes = wh.stage(loads.price_corrections(wh.read("price_history"), right), "corrections")
        dates = changes.select(utc_date("ingestion_ts").alias(PARTITION)).distinct()
        wh.append("gold_backlog", dates.select(F.lit("date").alias("kind"), F.date_format(PARTITION, "yyyy-MM-dd").alias("value")))
        stored = on_dates(wh.read("price_history", with_partition=True), dates).drop(PARTITION)
        kept = stored.join(changes.select(*loads.PRICE_KEY), loads.PRICE_KEY, "left_anti").select(*stored.columns)
        corrected = changes.withColumnRenamed("new_price", "price_eur_l").select(*stored.columns)
        wh.overwrite_dates("price_history", kept.unionByName(corrected))
        refresh_gold(wh)
        wh.append("etl_runs", etl_row(wh, now, "SUCCESS", f"{changes.count()} prices corrected", True))
        return changes
    except Exception as exc:
        wh.append("etl_runs", etl_row(wh, now, "ERROR", f"{type(exc).__name__}: {exc}", False))
        raise


def rebuild_gold(wh: Warehouse, zone: str = "UTC") -> DataFrame:
    """Recreate the GOLD star schema from the SILVER tables alone.

    Station ids with several SILVER rows are left out, and fact keys held by
    several price rows are not loaded; both are reported. Returns the facts.
    """
    spark = wh.spark
    silver_stations = wh.read("station_registry")
    accepted, rejected = loads.single_rows(silver_stations, ["ideess"], loads.STATION_VALUES)
    wh.report_rejects("rebuild_stations", rejected, ["ideess"])
    empty_stations = spark.createDataFrame([], wh.read("gold_stations").schema)
    stations, _ = loads.merge_dim_station(empty_stations, accepted)
    wh.replace("gold_stations", stations)
    products = loads.product_rows(spark, PRODUCTS)
    wh.stage(products, "products").write.mode("overwrite").parquet(wh.path("gold_products"))
    times = loads.datetime_rows(wh.read("price_history").select("ingestion_ts").distinct(), zone)
    wh.stage(times, "times").write.mode("overwrite").parquet(wh.path("gold_datetimes"))
    facts = loads.resolve_fact_keys(wh.read("price_history"), wh.read("gold_stations"))
    single, dupes = loads.single_rows(facts, loads.FACT_KEY, ["station_key", "datetime_key", "price_eur_l"])
    wh.report_rejects("rebuild_facts", dupes, loads.FACT_KEY)
    staged = wh.stage(single.select(*loads.FACT_COLUMNS).withColumn(PARTITION, utc_date("ingestion_ts")), "rebuilt_facts")
    staged.hint("rebalance", PARTITION).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(PARTITION).parquet(wh.path("gold_facts"))
    wh.replace("gold_backlog", spark.createDataFrame([(RECONCILED, "all")], wh.read("gold_backlog").schema))
    return wh.read("gold_facts")
