"""Table schemas and the vocabulary of the price feed.

The feed publishes one JSON document per capture. The station list sits under
one top-level key and every station is an object keyed by the feed's own
Spanish field names. These names, the three products the warehouse loads and
their fixed product keys are parameters of the jobs; the values below are the
defaults.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Top-level key of the station list in a capture document.
LIST_KEY = "ListaEESSPrecio"

# Station id key of a station object.
STATION_ID_KEY = "IDEESS"

# Station attribute keys of the feed, by the column each one loads into.
ATTRIBUTE_KEYS = {
    "rotulo": "Rótulo",
    "direccion": "Dirección",
    "municipio": "Municipio",
    "provincia": "Provincia",
    "ccaa": "CCAA",
}

# Coordinate keys of the feed (decimal-comma text), by column.
COORDINATE_KEYS = {
    "lat": "Latitud",
    "lon": "Longitud (WGS84)",
}

# Products the warehouse loads: product key, product name, price key in the feed.
PRODUCTS = [
    (1, "Gasoleo A", "Precio Gasoleo A"),
    (2, "Gasolina 95", "Precio Gasolina 95 E5"),
    (3, "AdBlue", "Precio AdBlue"),
]

# Price keys that the feed has also written in another way.
OTHER_SPELLINGS = {"Precio Gasoleo A": "Precio Gasóleo A"}

# Wide column name used for each product price when prices are kept side by side.
PRICE_COLUMNS = {"Gasoleo A": "gasoleo_a", "Gasolina 95": "gasolina_95", "AdBlue": "adblue"}

ATTRIBUTES = list(ATTRIBUTE_KEYS)
COORDINATES = list(COORDINATE_KEYS)
STATION_COLUMNS = ["ideess", *ATTRIBUTES, *COORDINATES]

PRICE = T.DecimalType(10, 3)
COORDINATE = T.DecimalType(10, 6)
DIFF = T.DecimalType(11, 3)


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


RAW_CAPTURES = _schema(
    ("ingestion_id", T.StringType(), True),
    ("ingestion_ts", T.TimestampType(), True),
    ("record_count", T.LongType(), True),
    ("payload", T.StringType(), True),
    ("source_url", T.StringType(), True),
)

LANDED_DOCS = _schema(
    ("path", T.StringType(), False),
    ("landed_at", T.TimestampType(), False),
    ("run_id", T.StringType(), True),
    ("captured_at", T.TimestampType(), True),
    ("source_url", T.StringType(), False),
    ("body", T.StringType(), False),
)

INGESTION_LOG = _schema(
    ("path", T.StringType(), True),
    ("ingestion_ts", T.TimestampType(), True),
    ("status", T.StringType(), True),
    ("record_count", T.LongType(), True),
    ("error_message", T.StringType(), True),
)

QUARANTINE = _schema(
    ("path", T.StringType(), True),
    ("run_id", T.StringType(), True),
    ("landed_at", T.TimestampType(), True),
    ("reason", T.StringType(), True),
    ("body", T.StringType(), True),
)

# Which landed file each streamed capture comes from.
CAPTURE_PLACES = _schema(
    ("ingestion_id", T.StringType(), False),
    ("landed_at", T.TimestampType(), True),
    ("path", T.StringType(), True),
)

# Streamed captures whose first file arrived after a later one; the earliest file of an id counts.
CAPTURE_REVISIONS = _schema(*[(f.name, f.dataType, f.nullable) for f in [*RAW_CAPTURES, *CAPTURE_PLACES.fields[1:]]])

SILVER_STATIONS = _schema(
    ("ideess", T.StringType(), False),
    ("rotulo", T.StringType(), True),
    ("direccion", T.StringType(), True),
    ("municipio", T.StringType(), True),
    ("provincia", T.StringType(), True),
    ("ccaa", T.StringType(), True),
    ("lat", COORDINATE, True),
    ("lon", COORDINATE, True),
)

SILVER_PRICES = _schema(
    ("ingestion_ts", T.TimestampType(), False),
    ("ideess", T.StringType(), False),
    ("product", T.StringType(), False),
    ("price_eur_l", PRICE, True),
)

STATION_CHANGES = _schema(
    ("source_url", T.StringType(), True),
    ("ingestion_ts", T.TimestampType(), True),
    ("ideess", T.StringType(), False),
    ("change", T.StringType(), False),
    ("rotulo", T.StringType(), True),
    *[(name, PRICE, True) for name in PRICE_COLUMNS.values()],
)

# Where in the feed the prices loaded by streams come from.
PRICE_PLACES = _schema(
    ("ingestion_ts", T.TimestampType(), False),
    ("ideess", T.StringType(), False),
    ("product", T.StringType(), False),
    ("ingestion_id", T.StringType(), True),
    ("pos", T.IntegerType(), True),
    ("price_eur_l", PRICE, True),
)

ETL_LOG = _schema(
    ("log_id", T.LongType(), True),
    ("load_ts", T.TimestampType(), True),
    ("ingestion_ts", T.TimestampType(), True),
    ("raw_count", T.LongType(), True),
    ("silver_count", T.LongType(), True),
    ("gold_count", T.LongType(), True),
    ("status", T.StringType(), True),
    ("message", T.StringType(), True),
)

GOLD_STATIONS = _schema(("station_key", T.LongType(), False), *[(f.name, f.dataType, f.nullable) for f in SILVER_STATIONS])

GOLD_PRODUCTS = _schema(
    ("product_key", T.LongType(), False),
    ("product", T.StringType(), False),
)

GOLD_DATETIMES = _schema(
    ("datetime_key", T.LongType(), False),
    ("ingestion_ts", T.TimestampType(), False),
    ("fecha", T.DateType(), True),
    ("hora", T.StringType(), True),
    ("dia", T.IntegerType(), True),
    ("mes", T.IntegerType(), True),
    ("ano", T.IntegerType(), True),
)

GOLD_FACTS = _schema(
    ("station_key", T.LongType(), False),
    ("product_key", T.LongType(), False),
    ("datetime_key", T.LongType(), False),
    ("ideess", T.StringType(), False),
    ("ingestion_ts", T.TimestampType(), False),
    ("price_eur_l", PRICE, True),
)

# Captures the SILVER loads have processed, keyed by (ingestion_id, ingestion_ts)
# compared null-safely, so a refresh parses only new RAW rows. RAW may gain another
# copy of a capture later; ``copies`` is how many were loaded.
LOADED_CAPTURES = _schema(
    ("ingestion_id", T.StringType(), True),
    ("ingestion_ts", T.TimestampType(), True),
    ("copies", T.LongType(), True),
)

# SILVER changes not yet merged into the GOLD facts: capture dates with new
# prices ('date', yyyy-MM-dd) and stations new to the GOLD dimension ('station', id).
GOLD_BACKLOG = _schema(
    ("kind", T.StringType(), False),
    ("value", T.StringType(), False),
)

# Declared schema of every stored table, by its name in the warehouse.
TABLES: dict[str, T.StructType] = {
    "raw_captures": RAW_CAPTURES,
    "landed_docs": LANDED_DOCS,
    "ingestion_log": INGESTION_LOG,
    "capture_places": CAPTURE_PLACES,
    "capture_revisions": CAPTURE_REVISIONS,
    "quarantine": QUARANTINE,
    "station_registry": SILVER_STATIONS,
    "price_history": SILVER_PRICES,
    "price_places": PRICE_PLACES,
    "station_changes": STATION_CHANGES,
    "etl_runs": ETL_LOG,
    "loaded_captures": LOADED_CAPTURES,
    "gold_backlog": GOLD_BACKLOG,
    "gold_stations": GOLD_STATIONS,
    "gold_products": GOLD_PRODUCTS,
    "gold_datetimes": GOLD_DATETIMES,
    "gold_facts": GOLD_FACTS,
}
