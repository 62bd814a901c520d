"""Map bands, extremes, trends and rankings against values worked out by hand."""

from __future__ import annotations

import decimal

from surtidor.operators import analytics
from surtidor.operators.nearby import cheapest_within
from surtidor.schemas import SILVER_PRICES, SILVER_STATIONS
from tests.fixtures import at

D = decimal.Decimal
CURRENT = "ideess string, product string, price_eur_l decimal(10,3), ingestion_ts timestamp"


def _current(spark, prices):
    # Stations named by letters and their prices are made up for the test.
    return spark.createDataFrame([(i, "Gasoleo A", D(p), at(2025, 12, 1)) for i, p in prices.items()], CURRENT)


def _stations(spark, rows):
    return spark.createDataFrame([(i, None, None, None, provincia, None, D(lat), D("1")) for i, provincia, lat in rows], SILVER_STATIONS)


def test_bands_put_a_boundary_price_in_the_higher_band(spark):
    # The range 1.000 to 1.300 has its boundaries at 1.100 and 1.200.
    current = _current(spark, {"a": "1.000", "b": "1.099", "c": "1.100", "d": "1.199", "e": "1.200", "f": "1.300"})
    # Station a has two rows that disagree on its place, b two that agree.
    stations = _stations(spark, [("a", "P", "1"), ("a", "P", "2"), ("b", "P", "3"), ("b", "Q", "3")])
    rows = {r.ideess: (r.band, r.lat) for r in analytics.price_bands(current, stations).collect()}
    assert rows == {"a": ("cheap", None), "b": ("cheap", D(3)), "c": ("mid", None), "d": ("mid", None), "e": ("expensive", None), "f": ("expensive", None)}
    flat = analytics.price_bands(_current(spark, {"a": "1.000", "b": "1.000"}), stations)
    assert [r.band for r in flat.collect()] == ["mid", "mid"]


def test_extremes_break_ties_by_station(spark):
    current = _current(spark, {"c": "1.000", "b": "1.000", "a": "1.200", "d": "1.200"})
    rows = analytics.extreme_stations(current, _stations(spark, []), k=2).collect()
    assert {(r.direction, r["rank"], r.ideess) for r in rows} == {("cheapest", 1, "b"), ("cheapest", 2, "c"), ("dearest", 1, "a"), ("dearest", 2, "d")}


def test_trend_leaves_out_the_start_of_its_range(spark):
    # Two days before the newest capture is the cut-off, itself left out; its end is kept.
    times = [at(2025, 12, 1), at(2025, 12, 1, 0, 0, 1), at(2025, 12, 3)]
    prices = spark.createDataFrame([(t, i, "Gasoleo A", D(p)) for t in times for i, p in (("a", "1.000"), ("b", "1.500"))], SILVER_PRICES)
    rows = analytics.price_trend(prices, last_days=2).orderBy("ingestion_ts").collect()
    assert [(r.mean_price, r.min_price, r.max_price, r.stations) for r in rows] == [(1.25, D("1.000"), D("1.500"), 2)] * 2


def test_tied_provinces_share_a_rank_and_an_unknown_one_is_a_group(spark):
    current = _current(spark, {"a": "1.000", "b": "1.000", "c": "1.200"})
    ranked = analytics.rank_prices(current, _stations(spark, [("a", "P", "1"), ("b", "Q", "1"), ("c", None, "1")]), ["provincia"])
    assert {(r.provincia, r["rank"], r.mean_price) for r in ranked.collect()} == {("P", 1, 1.0), ("Q", 1, 1.0), (None, 3, 1.2)}


def test_cheapest_station_nearby_reaches_across_the_date_line(spark):
    current = _current(spark, {"a": "1.500", "b": "1.400", "c": "1.000", "d": "0.900"})
    # a and b lie a tenth of a degree apart, c half a degree north of them; d has no valid latitude.
    places = [("a", "0", "179.95"), ("b", "0", "-179.95"), ("c", "0.5", "180"), ("d", "95", "180")]
    stations = spark.createDataFrame([(i, None, None, None, None, None, D(lat), D(lon)) for i, lat, lon in places], SILVER_STATIONS)
    rows = {r.ideess: (r.cheapest_ideess, r.cheapest_price, r.distance_km) for r in cheapest_within(current, stations, 20.0).collect()}
    assert rows == {"a": ("b", D("1.400"), 11.119), "b": ("b", D("1.400"), 0.0), "c": ("c", D("1.000"), 0.0)}


def test_brand_premium_compares_within_provinces(spark):
    # Only the last price of a day counts, so the 9.000 does not.
    prices = [(1, "a", "9.000"), (2, "a", "1.000"), (2, "b", "1.200"), (2, "c", "2.000")]
    prices = spark.createDataFrame([(at(2025, 12, 1, hour), i, "Gasoleo A", D(p)) for hour, i, p in prices], SILVER_PRICES)
    brands = [("a", "X", "P"), ("b", "Y", "P"), ("c", "X", "Q")]
    stations = spark.createDataFrame([(i, brand, None, None, province, None, None, None) for i, brand, province in brands], SILVER_STATIONS)
    rows = {r.rotulo: (r.stations, r.premium) for r in analytics.brand_premium(prices, stations).collect()}
    assert rows == {"X": (2, -0.05), "Y": (1, 0.1)}
