"""Flattening and field reading on hand-built payloads, odd rows included."""

from __future__ import annotations

import decimal
import json


from surtidor.functions.payload import is_one_document, list_elements
from surtidor.functions.text import parse_decimal
from surtidor.operators import checks, normalize
from surtidor.operators.loads import load_prices, raw_prices, raw_stations
from surtidor.schemas import RAW_CAPTURES, SILVER_PRICES, SILVER_STATIONS
from tests.fixtures import at, document, station

D = decimal.Decimal


def test_decimal_comma_conversion(spark):
    cases = {
        "1,459": D("1.459"), " 1,5 ": D("1.500"), ",5": D("0.500"), "1e2": D("100.000"),
        "1,4595": D("1.460"), "1,4585": D("1.459"), "-1,4585": D("-1.459"), "9999999,999": D("9999999.999"),
        "": None, "N/A": None, "NaN": None, "1.234,56": None, "12345678,9": None, "0,000": D("0.000"),
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select("t", parse_decimal("t", 10, 3).alias("v")).collect()}
    assert got == cases


def _raw(spark, payloads):
    # Capture rows made up for the test around the given payloads.
    rows = [(f"id{i}", at(2025, 12, 1, i), None, p, "u") for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, RAW_CAPTURES)


def test_odd_payloads_and_items(spark):
    good = document([station("1", "A", "M", "P", "1,0", "2,0", "1,5"), "bare string", None, {"IDEESS": None}, {"IDEESS": 7}])
    raw = _raw(
        spark,
        [
            good,
            '{"ListaEESSPrecio": {"IDEESS": "9"}}',  # list that is an object
            '{"ListaEESSPrecio": null}',
            '{"ListaEESSPrecio": [{"IDEESS": "2"}], "trunc',  # truncated document
            '{"listaeessprecio": [{"IDEESS": "3"}]}',  # miscased key
            document([]),
        ],
    )
    flat = normalize.flatten_stations(raw).orderBy("ingestion_id", "pos").collect()
    assert [(r.ingestion_id, r.pos, r.ideess) for r in flat] == [
        ("id0", 0, "1"), ("id0", 1, None), ("id0", 2, None), ("id0", 3, None), ("id0", 4, "7"),
    ]
    assert json.loads(flat[0].element)["Rótulo"] == "A"
    assert normalize.unpivot_prices(raw).count() == 15
    counts = {r.ingestion_id: r.actual_count for r in checks.capture_counts(raw).collect()}
    assert counts == {"id0": 5, "id1": None, "id2": None, "id3": None, "id4": None, "id5": 0}


def test_trim_keeps_other_whitespace(spark):
    raw = _raw(spark, [document([station("1", " A  ", "\tM ", "P", None, None)])])
    row = normalize.extract_stations(raw).first()
    assert row.rotulo == "A " and row.municipio == "\tM"


def test_first_price_per_key_and_anti_join(spark):
    # One station listed twice in one capture with different prices: the first listing wins.
    twice = document([station("5", "A", "M", "P", None, None, "1,100"), station("5", "A", "M", "P", None, None, "1,200")])
    raw = _raw(spark, [twice])
    rows = raw_prices(raw).collect()
    assert [(r.ideess, r.product, r.price_eur_l) for r in rows] == [("5", "Gasoleo A", D("1.100"))]
    stored = spark.createDataFrame([(at(2025, 12, 1, 0), "5", "Gasoleo A", D("9.000"))], SILVER_PRICES)
    assert load_prices(stored, raw).count() == 0


def test_first_sighting_wins_and_zero_prices_stay(spark):
    early = document([station("8", "OLD", "M", "P", "1,0", "2,0", "0,000")])
    late = document([station("8", "NEW", "M", "P", "1,0", "2,0", "-0,100")])
    raw = _raw(spark, [early, late])
    st = raw_stations(raw).collect()
    assert len(st) == 1 and st[0].rotulo == "OLD"
    assert sorted(r.price_eur_l for r in normalize.valid_prices(normalize.unpivot_prices(raw)).collect()) == [D("-0.100"), D("0.000")]
    empty = spark.createDataFrame([], SILVER_STATIONS)
    assert raw_stations(raw).join(empty, "ideess", "left_anti").count() == 1


def test_parse_failures_skip_blank_and_missing(spark):
    raw = _raw(spark, [document([station("1", "A", "M", "P", None, None, "N/A", "  ", None), station("2", "A", "M", "P", None, None, "N/A", "1.234,56")])])
    got = {(r.product, r.raw_value): r.occurrences for r in checks.price_parse_failures(raw).collect()}
    assert got == {("Gasoleo A", "N/A"): 2, ("Gasolina 95", "1.234,56"): 1}


def test_attribute_conflicts_null_equals_null(spark):
    a = document([station("1", "A", "M", "P", None, None)])
    b = document([station("1", "A", "M", "P", None, None)])
    c = document([station("2", "A", "M", "P", None, None), station("2", "B", "M", "P", None, None)])
    got = checks.station_attribute_conflicts(_raw(spark, [a, b, c])).collect()
    assert [(r.ideess, r.versions) for r in got] == [("2", 2)]


def test_items_keep_their_json_type(spark):
    # Made-up list items of every JSON type; two strings hold the text of a station.
    fake = json.dumps({"IDEESS": "9", "Precio Gasoleo A": "1,000"})
    items = [{"IDEESS": "1"}, "abc", fake, None, 7, "7", True, [{"IDEESS": "8"}], {"IDEESS": "{2}"}]
    escaped = json.dumps({"ListaEESSPrecio": [{"IDEESS": "1"}, fake]}).replace('"{', '"\\u007b')
    rows = normalize.flatten_stations(_raw(spark, [document(items), escaped, document([fake])])).orderBy("ingestion_id", "pos").collect()
    assert [json.loads(r.element) for r in rows] == [*items, {"IDEESS": "1"}, fake, fake]
    assert [r.ideess for r in rows] == ["1", *[None] * 7, "{2}", "1", None, None]


def test_only_strings_are_unreadable_prices(spark):
    # Prices made up for the test; only the texts are failures.
    values = [True, {"a": "x"}, ["x"], 123456789.5, "true", "{x}", '"']
    raw = _raw(spark, [document([station("1", "A", "M", "P", None, None, v) for v in values])])
    assert {r.raw_value for r in checks.price_parse_failures(raw).collect()} == {"true", "{x}", '"'}


def test_text_after_a_document_is_never_accepted(spark):
    """Deliberately malformed payloads, made up for the test."""
    good = document([station("1", "ALFA", "Noia", "CORUÑA", None, None, "1,5")])
    after = ["},0] x", ",0] x", ",0]", "] x", "]", ",0", " {}", ",{}", ',"x":1', "} x", ",1],2]"]
    rows = [("good", good), ("spaced", f" {good}\n"), *[(text, good + text) for text in after], ("cut", good[:-1]), ("empty", "")]
    table = spark.createDataFrame(rows, "name string, payload string")
    found = table.filter(list_elements("payload").isNotNull()).collect()
    assert sorted(r.name for r in found) == ["good", "spaced"]
    assert sorted(r.name for r in table.filter(is_one_document("payload")).collect()) == ["good", "spaced"]
