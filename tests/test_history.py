"""Station versions, daily prices and the price index on small hand-checked series. All stations and prices are made up."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from surtidor.operators import history, normalize
from surtidor.operators.names import unified
from surtidor.operators.checks import reconcile_prices
from surtidor.operators.loads import load_prices
from surtidor.plans import reports
from surtidor.schemas import SILVER_PRICES
from tests.fixtures import at, raw_rows, station

NAMES = ["ALFA", "BETA", "BETA", None, "ALFA"]


def _captures():
    days = [(f"c{i}", at(2025, 12, 1 + i), [station("1", name, "Noia", "CORUÑA", None, None, "1,5")]) for i, name in enumerate(NAMES)]
    return [*days, ("again", at(2025, 12, 1), [station("1", "ZETA", "Noia", "CORUÑA", None, None), station("", "B", "X", "Y", None, None)])]


def test_versions_neither_overlap_nor_leave_gaps(spark):
    captures, results = _captures(), []
    for order in (captures, captures[::-1] + captures):
        found = history.station_versions(normalize.extract_stations(raw_rows(spark, order))).collect()
        results.append(sorted((r.ideess, r.valid_from.day, r.valid_to.day if r.valid_to else None, r.rotulo) for r in found))
    assert results[0] == results[1] == [("", 1, None, "B"), ("1", 1, 2, "ALFA"), ("1", 2, 4, "BETA"), ("1", 4, 5, None), ("1", 5, None, "ALFA")]


def _prices(spark, rows):
    return spark.createDataFrame([(ts, i, "Gasoleo A", Decimal(p)) for ts, i, p in rows], SILVER_PRICES)


def _days(spark, rows):
    found = history.daily_prices(_prices(spark, rows)).collect()
    return {r.price_date.day: (float(r.low_price), float(r.high_price), float(r.close_price), round(r.mean_price, 9), r.observations) for r in found}


def test_daily_prices_weigh_each_price_by_how_long_it_holds(spark):
    rows = [(at(2025, 12, 1, 12), "1", "1.000"), (at(2025, 12, 1, 18), "1", "2.000"), (at(2025, 12, 1, 18), "1", "3.000"), (at(2025, 12, 4, 6), "1", "1.200"), (at(2025, 12, 5), "1", "1.600")]
    want = {1: (1, 2, 2, 1.5, 2), 2: (2, 2, 2, 2, 0), 3: (2, 2, 2, 2, 0), 4: (1.2, 2, 1.2, 1.4, 1), 5: (1.6, 1.6, 1.6, 1.6, 1)}
    assert _days(spark, rows) == want
    # An observation that repeats the price then holding changes only the count.
    repeated = _days(spark, [*rows, (at(2025, 12, 3, 7), "1", "2.000")])
    assert repeated == want | {3: (2, 2, 2, 2, 1)}


def _index(spark, rows):
    found = history.price_index(_prices(spark, rows)).collect()
    return {r.price_date.day: (r.matched, round(r.index_value, 9)) for r in found}


def test_index_follows_matched_stations_only(spark):
    rows = [(at(2025, 12, 1, h), "1", p) for h, p in ((3, "9.000"), (9, "1.000"))]
    rows += [(at(2025, 12, 1), "2", "3.000"), (at(2025, 12, 3), "1", "2.000"), (at(2025, 12, 3), "2", "3.000"), (at(2025, 12, 4), "3", "7.000"), (at(2025, 12, 5), "3", "14.000")]
    want = {1: (0, 100), 3: (2, 125), 4: (0, 125), 5: (1, 250)}
    assert _index(spark, rows) == want
    assert _index(spark, [*rows, (at(2025, 12, 3), "once", "99.000")]) == want
    assert _index(spark, [(ts, i, str(Decimal(p) * 3)) for ts, i, p in rows]) == want
    assert _index(spark, []) == {}


def test_nothing_is_missing_after_a_load(spark):
    r = random.Random(2)
    items = lambda: [station(str(r.randrange(6)), "A", "X", "Y", None, None, r.choice(["1,1", "1,2", "N/A"]), "1,3") for _ in range(5)]
    raw = raw_rows(spark, [(f"c{i}", at(2025, 12, 1 + i % 3), items()) for i in range(6)] + [("empty", at(2025, 12, 9), [])])
    stored = _prices(spark, [(at(2025, 12, 1), "0", "1.100"), (at(2025, 12, 2), "0", "9.000"), (at(2025, 12, 2), "gone", "1.000"), (at(2025, 12, 8), "0", "1.000")])
    check = lambda prices: {x.ingestion_ts.day: x for x in reconcile_prices(raw, normalize.valid_prices(normalize.unpivot_prices(raw)), prices).collect()}
    before, after = check(stored), check(stored.unionByName(load_prices(stored, raw)))
    assert before.keys() == after.keys() == {1, 2, 3, 9} and before[9][1:] == (0, 0, 0, 0, 0)
    assert all(x.raw_keys - x.missing == x.silver_keys - x.extra for x in [*before.values(), *after.values()])
    assert before[3].missing > 0 and {x.missing for x in after.values()} == {0}
    assert after[2].extra == before[2].extra > 0  # a load removes nothing


def test_changes_applied_in_order_give_back_every_capture(spark):
    r = random.Random(4)
    item = lambda: station(str(r.randrange(4)), r.choice(["A", "B", None]), "X", "Y", None, None, r.choice(["1,1", "N/A", None]))
    captures = [(f"c{i}", at(2025, 12, 1 + i), [item() for _ in range(r.randrange(4))]) for i in range(12)]
    items = history.capture_items(raw_rows(spark, captures)).cache()
    changes = sorted(history.station_changes(items).collect(), key=lambda c: c.ingestion_ts)
    now = {}
    for _, ts, _ in captures:
        for c in changes:
            if c.ingestion_ts.day == ts.day:
                assert (c.ideess in now) == (c.change != "added")
                assert c.change != "changed" or now[c.ideess] != tuple(c)[4:]
                now.pop(c.ideess, None)
                if c.change != "removed":
                    now[c.ideess] = tuple(c)[4:]
        least = {}
        for x in items.filter(items["ingestion_ts"] == ts).collect():
            values = tuple(x)[3:]
            if x.ideess is not None:
                least[x.ideess] = min(values, least.get(x.ideess, values), key=lambda v: [(p is not None, p or 0) for p in v])
        assert now == least


def test_refuel_times_compare_each_hour_with_its_week(spark):
    """One week (Monday 3 November 2025 in Madrid starts at 23:00 UTC) at 1.000, but 0.832 on Mondays at 5."""
    rows = [(at(2025, 11, 2, 22, 30), "1", "1.000"), (at(2025, 11, 3, 3, 30), "1", "0.832"), (at(2025, 11, 3, 4, 1), "1", "1.000"), (at(2025, 11, 9, 22), "1", "1.000")]
    found = {(r.weekday, r.hour): (r.readings, r.mean_diff) for r in history.refuel_times(_prices(spark, rows)).collect()}
    assert len(found) == 168 and found[1, 5] == (1, -0.167) and found[7, 23] == (1, 0.001)
    assert history.refuel_times(_prices(spark, rows[:-1])).count() == 0


def test_refuel_times_cut_a_long_held_price_into_weeks(spark):
    """Held from Monday 20 October to Sunday 2 November 2025 in Madrid, where 26 October has 25 hours."""
    rows = [(at(2025, 10, 19, 22), "1", "1.000"), (at(2025, 11, 2, 22), "1", "1.000")]
    found = {(r.weekday, r.hour): (r.readings, r.mean_diff) for r in history.refuel_times(_prices(spark, rows)).collect()}
    assert len(found) == 168 and found.pop((7, 2)) == (3, 0) and set(found.values()) == {(2, 0)}


def test_every_name_gets_its_most_frequent_spelling(spark):
    names = ["Coruña, A", "CORUN\u0303A A", "Coruña, A", "coruña-a", "Ávila", "avila", None, "--", "", "Ávila 2"]
    rows = spark.createDataFrame([(i, n, n) for i, n in enumerate(names)], "id int, town string, brand string")
    once = unified(rows, ["town"])
    want = ["Coruña, A"] * 4 + ["avila"] * 2 + names[6:]
    assert [tuple(r) for r in once.orderBy("id").collect()] == [(i, w, n) for i, (w, n) in enumerate(zip(want, names, strict=True))]
    assert [r.town for r in unified(once, ["town"]).orderBy("id").collect()] == want


def test_forecasts_follow_the_fuels_drift_and_use_nothing_later(spark):
    """Three stations rise by 0.010 a day; the third one's last reading of the 4th is a slip of the feed."""
    rows = [(at(2025, 12, d, h), i, f"1.{n}{d}0") for d in range(1, 6) for h in (3, 9, 15) for n, i in ((1, "1"), (2, "2"), (3, "3"))]
    rows = [(ts, i, "-1.340" if (ts.day, ts.hour, i) == (4, 15, "3") else p) for ts, i, p in rows]
    run = lambda kept: {(r.ideess, r.price_date.day): r for r in history.forecasts(_prices(spark, kept), last_days=2).collect()}
    found = run(rows)
    assert {k: (float(r.last_price), r.actual_price and float(r.actual_price), round(r.forecast, 6)) for k, r in found.items() if k[0] != "1"} == {
        ("2", 4): (1.23, 1.24, 1.24), ("2", 5): (1.24, 1.25, 1.25), ("2", 6): (1.25, None, 1.26),
        ("3", 4): (1.33, -1.34, 1.34), ("3", 5): (-1.34, 1.35, 1.35), ("3", 6): (1.35, None, 1.36),
    }
    other = run([(ts, i, "9.000" if ts.day == 5 else p) for ts, i, p in rows if ts.day < 5 or i == "1"])
    assert all(other[k].forecast == found[k].forecast for k in other if k[1] < 6) and ("2", 5) in other
    assert run([]) == {}


def test_forecasts_beat_the_last_price(spark, data_dir):
    week = reports.forecast_prices(spark, f"{data_dir}/sf0.1").filter("actual_price IS NOT NULL")
    errors = week.groupBy("product").agg(F.avg(F.abs(F.col("forecast") - F.col("actual_price"))).alias("ours"), F.avg(F.abs(F.col("last_price") - F.col("actual_price")).cast("double")).alias("last")).collect()
    assert len(errors) == 3 and all(e.ours < e["last"] for e in errors)
