"""Landed JSON files, the time dimension's zone and the fixed product dimension."""

from __future__ import annotations

import datetime as dt
import os

from surtidor.operators import loads
from surtidor.operators.ingest import validate_captures
from surtidor.sources.landing import landed_files
from tests.fixtures import C2, at, document


def test_landed_json_files_become_rows(spark, scratch):
    # Landed files made up for the test.
    folder = os.path.join(scratch, "landing", "feed=0001", "2026", "01", "01")
    os.makedirs(folder)
    with open(os.path.join(folder, "capture_20260101T030000_1000010000001.json"), "w", encoding="utf-8") as f:
        f.write("﻿" + document(C2) + "\n")
    with open(os.path.join(folder, "notes.json"), "w", encoding="utf-8") as f:
        f.write('{"ListaEESSPrecio": []}')
    rows = {os.path.basename(r.path): r for r in landed_files(spark, os.path.join(scratch, "landing"), "https://feed.example").collect()}
    named = rows["capture_20260101T030000_1000010000001.json"]
    assert named.run_id == "1000010000001" and named.captured_at == dt.datetime(2026, 1, 1, 3)
    assert rows["notes.json"].run_id is None and rows["notes.json"].landed_at is not None
    checked = {os.path.basename(r.path): (r.accepted, r.record_count, r.reason) for r in validate_captures(landed_files(spark, os.path.join(scratch, "landing"))).collect()}
    assert checked == {"capture_20260101T030000_1000010000001.json": (True, 2, None), "notes.json": (False, None, "no_id")}


def test_time_dimension_in_a_zone(spark):
    times = spark.createDataFrame([(at(2025, 12, 31, 23),)], "ingestion_ts timestamp")
    utc = loads.datetime_rows(times, "UTC").first()
    madrid = loads.datetime_rows(times, "Europe/Madrid").first()
    assert (utc.ano, utc.mes, utc.dia, utc.hora) == (2025, 12, 31, "23:00:00.000000")
    assert (madrid.ano, madrid.mes, madrid.dia, madrid.hora) == (2026, 1, 1, "00:00:00.000000")
    assert utc.datetime_key == madrid.datetime_key


def test_product_dimension_is_seeded_once(spark):
    products = loads.product_rows(spark)
    empty = spark.createDataFrame([], "product_key bigint, product string")
    first = loads.merge_dim_product(empty, products)
    assert sorted((r.product_key, r.product) for r in first.collect()) == [(1, "Gasoleo A"), (2, "Gasolina 95"), (3, "AdBlue")]
    assert loads.merge_dim_product(first, products).count() == 0


def test_calendar_fields_do_not_depend_on_the_session_zone(spark):
    from surtidor.functions.times import utc_date

    times = spark.createDataFrame([(at(2025, 12, 31, 23, 30),)], "ingestion_ts timestamp")
    seen = set()
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = loads.datetime_rows(times, "Europe/Madrid").first()
            d = times.select(utc_date("ingestion_ts")).first()[0]
            seen.add((r.fecha, r.hora, r.dia, r.mes, r.ano, r.datetime_key, d))
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert seen == {(dt.date(2026, 1, 1), "00:30:00.000000", 1, 1, 2026, 1767223800000000, dt.date(2025, 12, 31))}
