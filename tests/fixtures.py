"""Small hand-built captures for behaviour tests.

All stations, brands, places and prices here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from surtidor.schemas import LANDED_DOCS, RAW_CAPTURES

UTC = dt.timezone.utc


def at(*parts: int) -> dt.datetime:
    return dt.datetime(*parts, tzinfo=UTC)


def station(ideess, rotulo, municipio, provincia, lat, lon, diesel=None, petrol=None, adblue=None, **extra):
    item = {"IDEESS": ideess, "Rótulo": rotulo, "Dirección": "CALLE 1", "Municipio": municipio, "Provincia": provincia}
    if lat is not None:
        item["Latitud"] = lat
    if lon is not None:
        item["Longitud (WGS84)"] = lon
    for key, value in (("Precio Gasoleo A", diesel), ("Precio Gasolina 95 E5", petrol), ("Precio AdBlue", adblue)):
        if value is not None:
            item[key] = value
    item.update(extra)
    return item


def document(stations) -> str:
    return json.dumps({"Fecha": "", "ListaEESSPrecio": stations, "ResultadoConsulta": "OK"}, ensure_ascii=False)


# Captures c1..c4 of the golden case: (id, time, station objects).
C1 = [
    station("514", " ALFA ", "Outes", "CORUÑA", "42,85", "-8,9", "1,459", "1,559", ""),
    station("600", "BETA", "Noia", "CORUÑA", "42,78", "-8,88", "1,399", ""),
    station("700", "ALFA", "Madrid", "MADRID", "", "-3,7", "1,4995", "1,600"),
    {"IDEESS": None, "Rótulo": "X", "Precio Gasoleo A": "1,111"},
]
C2 = [
    station("514", "ALFA", "Outes", "CORUÑA", "42,85", "-8,9", "1,479", "1,559", "0,899"),
    station("700", "ALFA", "Madrid", "MADRID", "", "-3,7", "N/A", "1,620"),
]
C3 = [
    station("514", "ALFA", "Outes", "CORUÑA", "42,85", "-8,9", "1,479", "1,539", ""),
    station("600", "GAMMA", "Noia", "CORUÑA", "42,78", "-8,88", "1,419", ""),
]
CAPTURES = [
    ("c1", at(2025, 12, 31, 20), C1),
    ("c2", at(2025, 12, 31, 23), C2),
    ("c3", at(2026, 1, 1, 2), C3),
    ("c4", at(2026, 1, 1, 5), []),
]


def landed(spark: SparkSession) -> DataFrame:
    """The golden captures as landed files, plus a re-sent id and two bad files."""
    rows = []
    for i, (cid, ts, items) in enumerate(CAPTURES):
        rows.append((f"landing/{cid}.json", ts + dt.timedelta(minutes=5), cid, ts, "https://feed.example/ccaa/01", document(items)))
    changed = [station("514", "ALFA", "Outes", "CORUÑA", "42,85", "-8,9", "9,999")]
    rows.append(("landing/c2-again.json", at(2026, 1, 1, 7), "c2", at(2026, 1, 1, 7), "https://feed.example/ccaa/01", document(changed)))
    rows.append(("landing/bad1.json", at(2026, 1, 1, 8), "bad1", at(2026, 1, 1, 8), "https://feed.example/ccaa/01", '{"Nota": "sin lista"}'))
    rows.append(("landing/bad2.json", at(2026, 1, 1, 8, 1), "bad2", at(2026, 1, 1, 8), "https://feed.example/ccaa/01", '{"ListaEESSPrecio": [{"IDEESS": "1"'))
    return spark.createDataFrame(rows, LANDED_DOCS)


def smoke_row(spark: SparkSession) -> DataFrame:
    """A connectivity-test row written straight into RAW: no id, no list."""
    payload = json.dumps({"test": True, "message": "connection check", "source": "test"})
    return spark.createDataFrame([(None, at(2026, 1, 1, 6), None, payload, "https://test.local")], RAW_CAPTURES)


def raw_rows(spark: SparkSession, captures) -> DataFrame:
    rows = [(cid, ts, len(items), document(items), "https://feed.example/ccaa/01") for cid, ts, items in captures]
    return spark.createDataFrame(rows, RAW_CAPTURES)
