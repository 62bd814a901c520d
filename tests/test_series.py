"""Bucketed series steps against a brute-force pandas version on random rows."""

from __future__ import annotations

import datetime as dt
import decimal
import random

import pandas as pd
import pytest

from surtidor.operators import series
from surtidor.schemas import SILVER_PRICES

D = decimal.Decimal
UTC = dt.timezone.utc


def _rows(seed: int):
    # Random price rows made up for the test, with duplicates and NULL prices.
    rnd = random.Random(seed)
    start = dt.datetime(2025, 11, 1, tzinfo=UTC)
    rows = []
    for ideess in ["1", "2", " 2", "999"]:
        for product in ["Gasoleo A", "AdBlue"]:
            n = 60 if ideess == "999" else rnd.randint(0, 12)
            for _ in range(n):
                ts = start + dt.timedelta(minutes=rnd.choice([0, 30, 90, 180, 400, 1500, 3000]) * rnd.randint(0, 6))
                price = None if rnd.random() < 0.05 else D(rnd.choice(["1.250", "1.250", "1.300", "1.275", "0.000", "-0.010"]))
                rows.append((ts, ideess, product, price))
                if rnd.random() < 0.1:
                    rows.append((ts, ideess, product, D("1.111")))
    return rows


def _expected(rows):
    pdf = pd.DataFrame(rows, columns=["ingestion_ts", "ideess", "product", "price_eur_l"]).dropna(subset=["price_eur_l"])
    obs = pdf.groupby(["ideess", "product", "ingestion_ts"], as_index=False)["price_eur_l"].min()
    obs = obs.sort_values(["ideess", "product", "ingestion_ts"])
    obs["prev"] = obs.groupby(["ideess", "product"])["price_eur_l"].shift(1)
    changes = {
        (r.ideess, r.product, r.ingestion_ts.to_pydatetime()): (r.price_eur_l, None if pd.isna(r.prev) else r.prev)
        for r in obs.itertuples()
    }
    obs["start"] = obs["prev"].isna() | (obs["prev"] != obs["price_eur_l"])
    obs["run"] = obs.groupby(["ideess", "product"])["start"].cumsum()
    periods = set()
    for (ideess, product, _), g in obs.groupby(["ideess", "product", "run"]):
        periods.add((ideess, product, g.ingestion_ts.min().to_pydatetime(), g.ingestion_ts.max().to_pydatetime(), g.price_eur_l.iloc[0], len(g)))
    return changes, periods


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("bucket", ["hour", "day"])
def test_changes_and_periods_match_brute_force(spark, seed, bucket):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "ingestion_ts timestamp, ideess string, product string, price_eur_l decimal(10,3)")
    want_changes, want_periods = _expected(rows)

    def naive(ts):
        return ts.astimezone(UTC) if ts.tzinfo else ts.replace(tzinfo=UTC)

    got = {(r.ideess, r.product, naive(r.ingestion_ts)): (r.price_eur_l, r.prev_price) for r in series.price_changes(df, bucket).collect()}
    assert got == {k: v for k, v in want_changes.items()}
    for r in series.price_changes(df, bucket).collect():
        if r.prev_price is None:
            assert r.diff is None and r.direction is None
        else:
            assert r.diff == r.price_eur_l - r.prev_price
            assert r.direction == ("up" if r.diff > 0 else "down" if r.diff < 0 else "flat")
    periods = {
        (r.ideess, r.product, naive(r.first_ts), naive(r.last_ts), r.price_eur_l, r.observations)
        for r in series.stable_periods(df, bucket).collect()
    }
    assert periods == want_periods


def test_current_price_takes_smallest_at_latest_time(spark):
    t1, t2 = dt.datetime(2025, 11, 1, tzinfo=UTC), dt.datetime(2025, 11, 2, tzinfo=UTC)
    rows = [(t1, "1", "Gasoleo A", D("1.000")), (t2, "1", "Gasoleo A", D("1.300")), (t2, "1", "Gasoleo A", D("1.200")), (t2, "1", "AdBlue", None)]
    df = spark.createDataFrame(rows, SILVER_PRICES.simpleString().replace("not null", ""))
    got = [(r.product, r.price_eur_l) for r in series.current_prices(df).collect()]
    assert got == [("Gasoleo A", D("1.200"))]
    as_of = [(r.product, r.price_eur_l) for r in series.current_prices(df, t1).collect()]
    assert as_of == [("Gasoleo A", D("1.000"))]
