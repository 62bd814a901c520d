"""Physical plan checks: built-in expressions only, pushdown and single parses."""

from __future__ import annotations

import re

import pytest

from surtidor.plans import reports
from surtidor.plans.refresh import ingest_landed, pending_captures
from surtidor.plans.warehouse import Warehouse, on_dates
from surtidor.schemas import LOADED_CAPTURES
from tests.fixtures import at, landed, raw_rows

READ_ONLY = [
    name
    for name in dir(reports)
    if not name.startswith("_") and callable(getattr(reports, name)) and getattr(getattr(reports, name), "__module__", "") == reports.__name__
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(READ_ONLY))
def test_no_python_evaluation(spark, data_dir, name):
    plan = _plan(getattr(reports, name)(spark, f"{data_dir}/sf0.001"))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_unpivot_parses_each_payload_once(spark, data_dir):
    plan = _plan(reports.unpivot_prices(spark, f"{data_dir}/sf0.001"))
    assert plan.count("from_json(StructField(ListaEESSPrecio") == 1
    assert "Exchange" not in plan


def test_price_filters_reach_the_scan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = _plan(reports.current_prices_as_of(spark, f"{data_dir}/sf0.001"))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "LessThanOrEqual(ingestion_ts" in scan and "IsNotNull(price_eur_l)" in scan
    mart = _plan(reports.price_mart(spark, f"{data_dir}/sf0.001"))
    scan = next(line for line in mart.splitlines() if "FileScan parquet" in line and "price_history" in line)
    assert "EqualTo(product,Gasoleo A)" in scan and "GreaterThanOrEqual(ingestion_ts" in scan


def test_column_pruning_on_raw(spark, data_dir):
    plan = _plan(reports.capture_summary(spark, f"{data_dir}/sf0.001"))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "payload" not in scan


def test_current_prices_is_one_aggregation(spark, data_dir):
    plan = _plan(reports.current_prices(spark, f"{data_dir}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 1 and "Window" not in plan


def test_refuel_times_keep_no_row_per_station_and_hour(spark, data_dir):
    plan = _plan(reports.cheapest_refuel_times(spark, f"{data_dir}/sf0.001"))
    assert "keys=[product" in plan and not re.search(r"keys=\[ideess[^\]]*weekday", plan)


def test_a_late_capture_reads_only_the_dates_it_touches(spark, scratch):
    """An old capture beside a new one: neither the dates in between nor other columns than the keys are read for them."""
    wh = Warehouse(spark, f"{scratch}/wh")
    days = [1, 10, 20, 28]
    wh.append("raw_captures", raw_rows(spark, [(f"c{d}", at(2025, 12, d), []) for d in days]))
    wh.append("loaded_captures", spark.createDataFrame([(f"c{d}", at(2025, 12, d), 1) for d in days[1:3]], LOADED_CAPTURES))
    pending = pending_captures(wh)
    assert sorted(r.ingestion_id for r in pending.collect()) == ["c1", "c28"]
    files = wh.read("raw_captures", with_partition=True)
    stored = on_dates(files, files.filter("ingestion_id IN ('c1', 'c28')"))
    for df in (pending, stored):
        scans = [line for line in _plan(df).splitlines() if "FileScan parquet" in line and "payload" in line]
        assert scans and all("2025-12-01" in s and "2025-12-28" in s and "2025-12-10" not in s for s in scans if "capture_date" in s)
        assert len(df.inputFiles()) >= 2


def test_a_batch_reads_only_its_own_dates(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.append("raw_captures", raw_rows(spark, [(f"old{d}", at(2025, 11, d), []) for d in range(1, 9)]))
    captures = ingest_landed(wh, landed(spark)).captures(wh)
    assert sorted(r.ingestion_id for r in captures.collect()) == ["c1", "c2", "c3", "c4"]
    scan = next(line for line in _plan(captures).splitlines() if "FileScan parquet" in line and "payload" in line)
    assert "PartitionFilters: [capture_date" in scan and "2025-12-31" in scan and "2025-11" not in scan
