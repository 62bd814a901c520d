"""Streams equal their batch answers for any split of the input and across restarts."""

from __future__ import annotations

import decimal
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from surtidor.operators import series
from surtidor.plans import refresh as jobs
from surtidor.plans.warehouse import Warehouse
from surtidor.schemas import LANDED_DOCS, RAW_CAPTURES, SILVER_PRICES
from surtidor.sources.landing import landing_stream
from surtidor.streaming import alerts
from surtidor.streaming import jobs as streams
from surtidor.streaming.sinks import BucketedTable
from tests.fixtures import at, landed, raw_rows, station

D = decimal.Decimal


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _split(df, folder: str, parts: int, seed: int) -> None:
    """Write ``df`` as ``parts`` files in random row order (late rows included)."""
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for i in range(parts):
        shuffled.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def _prices_stream(spark, folder):
    return spark.readStream.schema(SILVER_PRICES).option("maxFilesPerTrigger", 1).parquet(folder)


def test_stream_current_prices_equals_batch_across_restart(spark, data_dir, scratch):
    prices = spark.read.schema(SILVER_PRICES).parquet(f"{data_dir}/odd/price_history.parquet")
    first, second = prices.randomSplit([0.6, 0.4], seed=7)
    source = f"{scratch}/in"
    _split(first, source, 3, 1)
    target = BucketedTable(spark, f"{scratch}/current", streams.CURRENT, ["ideess", "product"], buckets=8)
    streams.current_prices_stream(spark, _prices_stream(spark, source), target, f"{scratch}/ckpt")
    _split(second, source, 2, 2)
    streams.current_prices_stream(spark, _prices_stream(spark, source), target, f"{scratch}/ckpt")
    want = series.current_prices(prices).select("ideess", "product", "price_eur_l", "ingestion_ts")
    assert _bag(target.read()) == _bag(want)


def test_stream_price_changes_equals_batch_across_restart(spark, data_dir, scratch):
    prices = spark.read.schema(SILVER_PRICES).parquet(f"{data_dir}/sf0.001/price_history.parquet")
    first, second = prices.randomSplit([0.5, 0.5], seed=3)
    source = f"{scratch}/in"
    store = streams.ChangeStore.at(spark, f"{scratch}/store", buckets=8)
    _split(first, source, 2, 5)
    streams.price_changes_stream(spark, _prices_stream(spark, source), store, f"{scratch}/ckpt")
    _split(second, source, 2, 6)
    streams.price_changes_stream(spark, _prices_stream(spark, source), store, f"{scratch}/ckpt")
    assert _bag(store.changes.read()) == _bag(series.price_changes(prices))


def test_stream_price_changes_in_time_order_and_replayed(spark, data_dir, scratch):
    prices = spark.read.schema(SILVER_PRICES).parquet(f"{data_dir}/odd/price_history.parquet")
    source = f"{scratch}/in"
    cut1, cut2 = "2025-11-15", "2025-11-25"
    for part in (
        prices.filter(F.col("ingestion_ts") < cut1),
        prices.filter((F.col("ingestion_ts") >= cut1) & (F.col("ingestion_ts") < cut2)),
        prices.filter(F.col("ingestion_ts") >= cut2),
    ):
        part.coalesce(1).write.mode("append").parquet(source)
    store = streams.ChangeStore.at(spark, f"{scratch}/store", buckets=8)
    streams.price_changes_stream(spark, _prices_stream(spark, source), store, f"{scratch}/ckpt")
    want = _bag(series.price_changes(prices))
    assert _bag(store.changes.read()) == want
    # The same files streamed again from a new checkpoint change nothing.
    streams.price_changes_stream(spark, _prices_stream(spark, source), store, f"{scratch}/ckpt-again")
    assert _bag(store.changes.read()) == want


def test_stream_ingest_equals_batch_and_replay_adds_nothing(spark, scratch):
    files = landed(spark)
    source = f"{scratch}/landing"
    for row in files.orderBy("landed_at", "path").collect():
        spark.createDataFrame([row], LANDED_DOCS).coalesce(1).write.mode("append").parquet(source)
    wh = Warehouse(spark, f"{scratch}/wh")
    stream = landing_stream(spark, source, "parquet", max_files=2)
    streams.ingest_stream(wh, stream, f"{scratch}/ckpt")
    streams.ingest_stream(wh, landing_stream(spark, source, "parquet", max_files=2), f"{scratch}/ckpt")
    batch = Warehouse(spark, f"{scratch}/batch")
    jobs.ingest_landed(batch, files)
    assert _bag(wh.read("raw_captures")) == _bag(batch.read("raw_captures"))
    staged = [p for p in Path(wh.root, "_staging").rglob("*") if p.is_file()]
    assert not staged  # a finished stream leaves only its tables
    # A batch replayed from scratch over the same RAW appends nothing.
    streams.ingest_stream(wh, landing_stream(spark, source, "parquet"), f"{scratch}/ckpt-replay")
    assert wh.read("raw_captures").count() == 4


def test_stream_refresh_equals_batch_refresh_across_restart(spark, scratch):
    import datetime as dt

    now = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)
    files = landed(spark).orderBy("landed_at", "path").collect()
    source = f"{scratch}/landing"
    wh = Warehouse(spark, f"{scratch}/wh")
    for row in files[:3]:
        spark.createDataFrame([row], LANDED_DOCS).coalesce(1).write.mode("append").parquet(source)
    streams.refresh_stream(wh, landing_stream(spark, source, "parquet", max_files=1), f"{scratch}/ckpt", now)
    for row in files[3:]:
        spark.createDataFrame([row], LANDED_DOCS).coalesce(1).write.mode("append").parquet(source)
    streams.refresh_stream(wh, landing_stream(spark, source, "parquet", max_files=2), f"{scratch}/ckpt", now)
    batch = Warehouse(spark, f"{scratch}/batch")
    jobs.ingest_landed(batch, landed(spark))
    assert jobs.refresh(batch, now) == "OK"
    for name in ("raw_captures", "price_history", "station_registry", "gold_facts", "gold_datetimes"):
        assert _bag(wh.read(name)) == _bag(batch.read(name)), name
    assert {r.status for r in wh.read("etl_runs").collect()} == {"SUCCESS"}


def test_stream_station_load_freezes_first_sighting(spark, scratch):
    from tests.fixtures import C1, C3, document

    # Landed files made up for the test: station 600 is BETA first, GAMMA later.
    rows = [
        ("landing/a.json", at(2026, 1, 1, 1), "a", at(2026, 1, 1, 0), "u", document(C1)),
        ("landing/b.json", at(2026, 1, 1, 4), "b", at(2026, 1, 1, 3), "u", document(C3)),
    ]
    source = f"{scratch}/landing"
    for row in rows:
        spark.createDataFrame([row], LANDED_DOCS).coalesce(1).write.mode("append").parquet(source)
    wh = Warehouse(spark, f"{scratch}/wh")
    handler_stream = landing_stream(spark, source, "parquet", max_files=1)
    streams.station_load_stream(wh, handler_stream, f"{scratch}/ckpt")
    got = {r.ideess: r.rotulo for r in wh.read("station_registry").collect()}
    assert got == {"514": "ALFA", "600": "BETA", "700": "ALFA"}


@pytest.mark.parametrize("order", [["a", "b", "c"], ["c", "b", "a"], ["b", "c", "a"]])
def test_streamed_prices_do_not_depend_on_the_order_of_arrival(spark, scratch, order):
    # Three made-up captures of one time give three prices for one key; the first id counts.
    when = at(2025, 12, 1)
    prices = {"a": "1,400", "b": "1,500", "c": "1,400"}
    source = f"{scratch}/raw"
    wh = Warehouse(spark, f"{scratch}/wh")
    stored = spark.createDataFrame([(when, "2", "Gasoleo A", D("9.000"))], SILVER_PRICES)
    wh.append("price_history", stored)
    for name in order:
        items = [station(i, "A", "M", "P", None, None, prices[name]) for i in ("1", "2")]
        raw_rows(spark, [(name, when, items)]).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(RAW_CAPTURES).parquet(source)
        streams.load_prices_stream(wh, stream, f"{scratch}/ckpt")
    want = {("1", D("1.400")): 1, ("2", D("9.000")): 1}
    assert _bag(wh.read("price_history").select("ideess", "price_eur_l")) == want
    # The same captures streamed again from a new checkpoint change nothing.
    streams.load_prices_stream(wh, spark.readStream.schema(RAW_CAPTURES).parquet(source), f"{scratch}/ckpt-again")
    assert _bag(wh.read("price_history").select("ideess", "price_eur_l")) == want


def _run_list(spark, files):
    """Run list of (file name, run id, hour of landing) rows."""
    rows = [(name, run, None, "u", at(2026, 1, 1, hour), f"p{hour}") for name, run, hour in files]
    return spark.createDataFrame(rows, "file string, run_id string, captured_at timestamp, source_url string, landed_at timestamp, path string")


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4], [4, 2, 3, 1, 0]])
def test_capture_files_load_alike_in_any_order_and_under_any_name(spark, scratch, order):
    """Capture files made up for the test: the first file of run a is broken, so its second one counts."""
    from tests.fixtures import document

    bodies = ['{"broken', document([station("1", "A", "M", "P", None, None)]), document([]), document([station("2", "B", "M", "P", None, None)]), "﻿" + document([]) + "\n"]
    ids, folder, wh = ["a", "a", "a", "b", None], Path(scratch, "in"), Warehouse(spark, f"{scratch}/wh")
    folder.mkdir()
    wh.append("raw_captures", raw_rows(spark, [("stored", at(2025, 1, 1), [])]))
    names = [f"{order[i]}-{i}.json" for i in range(5)]
    runs = _run_list(spark, [(names[i], ids[i], i) for i in range(5)])
    for i in order:
        (folder / names[i]).write_text(bodies[i], encoding="utf-8")
        if i in order[1:4:2]:
            streams.ingest_files_stream(wh, str(folder), runs, f"{scratch}/ckpt")
    (folder / "unlisted.json").write_text(document([]))
    for checkpoint in ("ckpt", "ckpt-again"):
        streams.ingest_files_stream(wh, str(folder), runs, f"{scratch}/{checkpoint}")
        found = {(r.ingestion_id, r.ingestion_ts.hour, r.record_count, r.source_url) for r in wh.read("raw_captures").collect()}
        assert found == {("stored", 0, 0, "https://feed.example/ccaa/01"), ("a", 1, 1, "u"), ("b", 3, 1, "u")}
        assert wh.read("raw_captures").count() == 3
    assert {r.reason for r in wh.read("quarantine").collect()} == {"bad_json", "no_id"}


def test_low_price_alerts_are_the_same_for_any_split(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    prices = spark.read.schema(SILVER_PRICES).parquet(f"{folder}/price_history.parquet")
    stations = spark.read.parquet(f"{folder}/station_registry.parquet")
    wh, source = Warehouse(spark, scratch), f"{scratch}/in"
    store = alerts.AlertStore.at(spark, f"{scratch}/serving")
    for seed, part in enumerate(prices.randomSplit([0.5, 0.5], seed=9)):
        _split(part, source, 2, seed)
        alerts.low_price_alerts_stream(wh, _prices_stream(spark, source), stations, store, f"{scratch}/ckpt")
    assert _bag(store.read()) == _bag(alerts.stream_low_price_alerts(spark, folder)) != Counter()


def test_a_late_price_withdraws_alerts(spark, scratch):
    """Station 2 is cheaper from the 1st on, which shows only after station 1's fall on the 3rd was reported."""
    wh, source = Warehouse(spark, scratch), f"{scratch}/in"
    store = alerts.AlertStore.at(spark, f"{scratch}/serving")
    stations = spark.createDataFrame([("1", None), ("2", None), ("2", None)], "ideess string, provincia string")
    found = []
    for rows in ([(1, "1", "1.500"), (3, "1", "1.400"), (4, "1", "0.000"), (4, "none", "0.100")], [(1, "2", "1.300")], [(5, "1", "1.200"), (5, "2", "1.200")]):
        spark.createDataFrame([(at(2025, 12, d, 3), i, "AdBlue", D(p)) for d, i, p in rows], SILVER_PRICES).coalesce(1).write.mode("append").parquet(source)
        alerts.low_price_alerts_stream(wh, _prices_stream(spark, source), stations, store, f"{scratch}/ckpt")
        found.append([(r.provincia, r.ingestion_ts.day, str(r.low_price), str(r.previous_low), r.ideess) for r in store.read().collect()])
    assert found == [[(None, 3, "1.400", "1.500", "1")], [], [(None, 5, "1.200", "1.300", "1")]]
