"""Ingestion, refresh, upserts and rebuild on the hand-built golden captures."""

from __future__ import annotations

import decimal
from collections import Counter

import pytest
from pyspark.sql import functions as F

from surtidor.operators import ingest as ing
from surtidor.operators import checks, loads, series
from surtidor.operators.conform import conform_table
from surtidor.plans import refresh as jobs
from surtidor.plans.warehouse import Warehouse
from surtidor.schemas import GOLD_FACTS, GOLD_STATIONS, OTHER_SPELLINGS, SILVER_PRICES, SILVER_STATIONS
from tests.fixtures import at, landed, raw_rows, smoke_row, station

D = decimal.Decimal
NOW = at(2026, 1, 2)


def _loaded(spark, scratch) -> Warehouse:
    wh = Warehouse(spark, scratch)
    result = jobs.ingest_landed(wh, landed(spark))
    assert sorted(r.ingestion_id for r in result.appended.collect()) == ["c1", "c2", "c3", "c4"]
    wh.append("raw_captures", smoke_row(spark))
    return wh


def _snapshot(wh: Warehouse):
    return {
        name: Counter(tuple(r) for r in wh.read(name).collect())
        for name in ("raw_captures", "station_registry", "price_history", "gold_stations", "gold_products", "gold_datetimes", "gold_facts")
    }


def test_ingestion_outcomes_and_rerun(spark, scratch):
    wh = _loaded(spark, scratch)
    log = {r.path: (r.status, r.record_count) for r in wh.read("ingestion_log").collect()}
    assert log["landing/c2-again.json"] == ("DUPLICATE", 1)
    assert log["landing/c4.json"] == ("SUCCESS", 0)
    assert log["landing/bad1.json"][0] == "ERROR" and log["landing/bad2.json"][0] == "ERROR"
    assert {r.reason for r in wh.read("quarantine").collect()} == {"no_list", "bad_json"}
    again = jobs.ingest_landed(wh, landed(spark))
    assert again.appended.count() == 0
    assert wh.read("raw_captures").count() == 5


def test_golden_refresh(spark, scratch):
    wh = _loaded(spark, scratch)
    assert jobs.refresh(wh, NOW) == "OK"
    stations = {r.ideess: r for r in wh.read("station_registry").collect()}
    assert set(stations) == {"514", "600", "700"}
    assert stations["514"].rotulo == "ALFA" and stations["600"].rotulo == "BETA"
    assert stations["700"].lat is None and all(s.ccaa is None for s in stations.values())
    per_product = Counter(r.product for r in wh.read("price_history").collect())
    assert per_product == {"Gasoleo A": 6, "Gasolina 95": 5, "AdBlue": 1}
    assert wh.read("gold_facts").count() == 12
    assert wh.read("gold_datetimes").count() == 3
    assert sorted(r.product_key for r in wh.read("gold_products").collect()) == [1, 2, 3]
    log = wh.read("etl_runs").collect()
    assert len(log) == 1
    assert (log[0].status, log[0].raw_count, log[0].silver_count, log[0].gold_count) == ("SUCCESS", 5, 12, 12)
    assert log[0].ingestion_ts == at(2026, 1, 1, 6).replace(tzinfo=None)
    diesel = {r.ideess: r.price_eur_l for r in series.current_prices(wh.read("price_history")).filter("product = 'Gasoleo A'").collect()}
    assert diesel == {"600": D("1.419"), "514": D("1.479"), "700": D("1.500")}
    latest = {r.ideess for r in series.latest_capture_prices(wh.read("price_history")).filter("product = 'Gasoleo A'").collect()}
    assert latest == {"514", "600"}
    # After a refresh the grain and the references hold.
    assert checks.duplicate_keys(wh.read("price_history"), ["ingestion_ts", "ideess", "product"], "price_eur_l").count() == 0
    assert checks.duplicate_keys(wh.read("gold_facts"), ["ideess", "product_key", "ingestion_ts"]).count() == 0
    assert checks.orphan_keys(wh.read("price_history"), wh.read("station_registry")).count() == 0


def test_second_refresh_changes_only_the_log(spark, scratch):
    wh = _loaded(spark, scratch)
    assert jobs.refresh(wh, NOW) == "OK"
    before = _snapshot(wh)
    assert jobs.refresh(wh, NOW) == "OK"
    assert _snapshot(wh) == before
    assert sorted(r.log_id for r in wh.read("etl_runs").collect()) == [1, 2]


def test_failed_refresh_logs_error_and_rerun_repairs(spark, scratch, tmp_path):
    wh = _loaded(spark, scratch)
    status = jobs.refresh(wh, NOW, fail_after_silver=True)
    assert status.startswith("ERROR")
    row = wh.read("etl_runs").collect()[0]
    assert row.status == "ERROR" and row.raw_count is None and row.gold_count is None
    assert jobs.refresh(wh, NOW) == "OK"
    clean = Warehouse(spark, str(tmp_path / "clean"))
    jobs.ingest_landed(clean, landed(spark))
    clean.append("raw_captures", smoke_row(spark))
    assert jobs.refresh(clean, NOW) == "OK"
    assert Counter(tuple(r) for r in wh.read("gold_facts").collect()) == Counter(tuple(r) for r in clean.read("gold_facts").collect())


def test_merge_dim_station_overwrites_with_null_and_rejects_duplicates(spark):
    # Stations made up for the test.
    target = spark.createDataFrame(
        [(11, "1", "A", "X", "M", "P", "C", D("1.000000"), D("2.000000")), (12, "2", "B", "Y", "M", "P", "C", None, None)], GOLD_STATIONS
    )
    source = spark.createDataFrame(
        [("1", "A2", None, "M", "P", None, None, None), ("2", "B", "Y", "M", "P", "C", None, None), ("2", "B3", "Y", "M", "P", "C", None, None), ("3", "N", None, None, None, None, None, None)],
        SILVER_STATIONS,
    )
    merged, rejected = loads.merge_dim_station(target, source)
    rows = {r.ideess: r for r in merged.collect()}
    assert rows["1"].station_key == 11 and rows["1"].rotulo == "A2" and rows["1"].direccion is None and rows["1"].lat is None
    assert rows["2"].rotulo == "B" and rows["2"].station_key == 12
    assert rows["3"].station_key is not None and rows["3"].station_key not in (11, 12)
    assert [r.ideess for r in rejected.collect()] == ["2"]


def test_merge_fact_corrects_inserts_and_rewrites_changed_dates_only(spark, scratch):
    wh = Warehouse(spark, scratch)
    old = spark.createDataFrame(
        [(1, 1, 1, "1", at(2025, 11, 1), D("1.000")), (1, 1, 2, "1", at(2025, 11, 2), D("1.100"))], GOLD_FACTS
    )
    wh.overwrite_dates("gold_facts", old)
    src = spark.createDataFrame(
        [(1, 1, 1, "1", at(2025, 11, 1), D("1.000")), (1, 1, 2, "1", at(2025, 11, 2), D("1.200")), (1, 1, 3, "1", at(2025, 11, 3), D("1.300")),
         (1, 1, 4, "1", at(2025, 11, 4), D("1.400")), (1, 1, 4, "1", at(2025, 11, 4), D("1.500"))],
        GOLD_FACTS,
    )
    changed = {r.ingestion_ts.day for r in loads.changed_fact_keys(wh.read("gold_facts"), src).collect()}
    assert changed == {2, 3}
    rejected = jobs.merge_facts(wh, src)
    assert rejected.count() == 1
    got = {r.ingestion_ts.day: r.price_eur_l for r in wh.read("gold_facts").collect()}
    assert got == {1: D("1.000"), 2: D("1.200"), 3: D("1.300")}


def test_merge_fact_adds_new_keys_without_rewriting_their_date(spark, scratch):
    wh = Warehouse(spark, scratch)
    fact = lambda hour, price: (1, 1, hour, "1", at(2025, 11, 1, hour), D(price))
    jobs.merge_facts(wh, spark.createDataFrame([fact(1, "1.000")], GOLD_FACTS))
    before = set(wh.read("gold_facts").inputFiles())
    jobs.merge_facts(wh, spark.createDataFrame([fact(1, "1.000"), fact(2, "1.100")], GOLD_FACTS))
    assert before < set(wh.read("gold_facts").inputFiles())
    # A key stored twice still takes a new price, in both rows.
    wh.append("gold_facts", spark.createDataFrame([fact(1, "1.000")], GOLD_FACTS))
    jobs.merge_facts(wh, spark.createDataFrame([fact(1, "1.200"), fact(3, "1.300")], GOLD_FACTS))
    assert sorted((r.datetime_key, r.price_eur_l) for r in wh.read("gold_facts").collect()) == [(1, D("1.200")), (1, D("1.200")), (2, D("1.100")), (3, D("1.300"))]


def test_conform_table_fails_on_null_key(spark, scratch):
    bad = spark.createDataFrame([(at(2025, 11, 1), None, "Gasoleo A", D("1.000"))], "ingestion_ts timestamp, ideess string, product string, price_eur_l decimal(10,3)")
    with pytest.raises(Exception, match="NULL in required column"):
        conform_table(bad, SILVER_PRICES, "price_history").write.parquet(f"{scratch}/out")


def test_rebuild_leaves_out_ambiguous_stations_and_keys(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.append("station_registry", spark.createDataFrame(
        [("1", "A", None, "M", "P", None, None, None), ("2", "B", None, "M", "P", None, None, None), ("2", "C", None, "M", "P", None, None, None)], SILVER_STATIONS))
    wh.append("price_history", spark.createDataFrame(
        [(at(2025, 11, 1), "1", "Gasoleo A", D("1.0")), (at(2025, 11, 1), "2", "Gasoleo A", D("1.0")),
         (at(2025, 11, 2), "1", "Gasoleo A", D("1.0")), (at(2025, 11, 2), "1", "Gasoleo A", D("1.1")), (at(2025, 11, 3), "1", "Otro", D("1.0"))], SILVER_PRICES))
    facts = jobs.rebuild_gold(wh).collect()
    assert [(r.ideess, r.ingestion_ts.day) for r in facts] == [("1", 1)]
    assert wh.read("gold_stations").count() == 1


def test_validation_reasons(spark):
    # Landed bodies made up for the test, one per rejection reason.
    bom = "﻿"
    rows = [
        ("a", None, '{"ListaEESSPrecio": []}'),
        ("b", "1", '{"ListaEESSPrecio": [1,2]}'),
        ("c", "2", bom + '  {"ListaEESSPrecio": [{}]}\n'),
        ("d", "3", '{"ListaEESSPrecio": [], "ListaEESSPrecio": []}'),  # duplicate key
        ("e", "4", '[{"ListaEESSPrecio": []}]'),
        ("f", "5", '{"ListaEESSPrecio": null}'),
        ("g", "6", '{"ListaEESSPrecio": {"IDEESS": "1"}}'),
        ("h", "7", "   "),
        ("i", "8", '{"listaeessprecio": []}'),
    ]
    df = spark.createDataFrame([(p, at(2025, 12, 1), r, None, "u", b) for p, r, b in rows], "path string, landed_at timestamp, run_id string, captured_at timestamp, source_url string, body string")
    got = {r.path: (r.accepted, r.record_count, r.reason) for r in ing.validate_captures(df).collect()}
    assert got == {
        "a": (False, None, "no_id"),
        "b": (True, 2, None),
        "c": (True, 1, None),
        "d": (False, None, "bad_json"),
        "e": (False, None, "bad_json"),
        "f": (False, None, "no_list"),
        "g": (False, None, "no_list"),
        "h": (False, None, "bad_json"),
        "i": (False, None, "no_list"),
    }


def test_incremental_refreshes_with_a_failure_equal_one_full_refresh(spark, scratch, tmp_path):
    files = landed(spark)
    early = files.filter(F.col("path") == "landing/c1.json")
    wh = Warehouse(spark, scratch)
    jobs.ingest_landed(wh, early)
    assert jobs.refresh(wh, NOW) == "OK"
    jobs.ingest_landed(wh, files)
    wh.append("raw_captures", smoke_row(spark))
    assert jobs.refresh(wh, NOW, fail_after_silver=True).startswith("ERROR")
    assert jobs.refresh(wh, NOW) == "OK"
    assert wh.read("gold_backlog").filter("kind <> 'reconciled'").count() == 0
    full = Warehouse(spark, str(tmp_path / "full"))
    jobs.ingest_landed(full, files)
    full.append("raw_captures", smoke_row(spark))
    assert jobs.refresh(full, NOW) == "OK"
    for name in ("gold_facts", "gold_datetimes", "gold_stations", "price_history"):
        assert Counter(tuple(r) for r in wh.read(name).collect()) == Counter(tuple(r) for r in full.read(name).collect()), name


def test_corrections_reach_the_facts_once(spark, scratch):
    other = {"Precio Gasóleo A": "1,700"}
    item = lambda i, diesel=None, **more: station(i, "A", "X", "Y", None, None, diesel, **more)
    items = [item("1", "1,100"), item("2", **other), item("3", "N/A", **other), item("4", "1,400"), item("5", **{"Precio Gasoleo A": None}, **other), item("6", "1,600")]
    wh, ts = Warehouse(spark, scratch), at(2025, 12, 1)
    wh.append("raw_captures", raw_rows(spark, [("a", ts, items)]))
    assert jobs.refresh(wh, NOW) == "OK"
    kept = [("1", "1.100"), ("4", "9.000"), ("6", "1.600"), ("6", "1.600"), ("gone", "1.000")]
    wh.overwrite_dates("price_history", spark.createDataFrame([(ts, i, "Gasoleo A", D(p)) for i, p in kept], SILVER_PRICES))
    changed = {r.ideess: (r.old_rows, r.old_price, r.new_price) for r in jobs.correct_prices(wh, OTHER_SPELLINGS, NOW).collect()}
    assert changed == {"2": (0, None, D("1.700")), "4": (1, D("9.000"), D("1.400")), "6": (2, D("1.600"), D("1.600"))}
    prices = {"1": D("1.100"), "2": D("1.700"), "4": D("1.400"), "6": D("1.600")}
    assert sorted((r.ideess, r.price_eur_l) for r in wh.read("price_history").collect()) == sorted((prices | {"gone": D(1)}).items())
    assert {r.ideess: r.price_eur_l for r in wh.read("gold_facts").collect()} == prices
    before = _snapshot(wh)
    assert jobs.correct_prices(wh, OTHER_SPELLINGS, NOW).count() == 0
    assert _snapshot(wh) == before and wh.read("etl_runs").count() == 3
