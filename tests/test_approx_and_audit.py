"""Approximate summaries within their error bounds; the audit row of a refresh."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from surtidor.plans import jobs, reports
from tests.compare import duck

UTC = dt.timezone.utc


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_snapshot_summary_within_five_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = reports.approx_snapshot_summary(spark, root).first()
    total, captures, stations = duck(root, "SELECT count(*), count(DISTINCT ingestion_ts), count(DISTINCT ideess) FROM price_history")[0]
    assert got.total_rows == total
    assert abs(got.captures - captures) <= 0.05 * captures
    assert abs(got.stations - stations) <= 0.05 * stations


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quartiles_within_one_percent_of_rank(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    current = {}
    for r in reports.current_prices(spark, root).collect():
        current.setdefault(r.product, []).append(float(r.price_eur_l))
    got = {r.product: r for r in reports.approx_price_quantiles(spark, root).collect()}
    assert set(got) == set(current)
    for product, prices in current.items():
        prices.sort()
        n = len(prices)
        for q, value in ((0.25, got[product].p25), (0.5, got[product].p50), (0.75, got[product].p75)):
            exact_rank = next(i for i, p in enumerate(prices) if i + 1 >= q * n)
            ranks = [i for i, p in enumerate(prices) if math.isclose(p, value, abs_tol=1e-9)]
            assert ranks, f"{product} q={q}: {value} is not a current price"
            assert min(abs(i - exact_rank) for i in ranks) <= 0.01 * n + 1e-9


def test_refresh_audit_row(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    now = dt.datetime(2026, 1, 1, tzinfo=UTC)
    row = jobs.refresh_etl_log(spark, root, now).collect()
    assert len(row) == 1
    row = row[0]
    last_id, newest, raw_rows, silver_rows = duck(
        root, "SELECT (SELECT max(log_id) FROM etl_runs), (SELECT max(ingestion_ts) FROM raw_captures), (SELECT count(*) FROM raw_captures), (SELECT count(*) FROM price_history)"
    )[0]
    new_prices = jobs.load_prices(spark, root).count()
    assert row.log_id == last_id + 1
    assert row.status == "SUCCESS" and row.load_ts == now.replace(tzinfo=None)
    assert row.ingestion_ts == newest.astimezone(UTC).replace(tzinfo=None)
    assert (row.raw_count, row.silver_count) == (raw_rows, silver_rows + new_prices)
    assert row.gold_count == jobs.refresh_warehouse(spark, root, now).count()
