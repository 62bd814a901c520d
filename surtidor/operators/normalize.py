"""RAW captures to typed rows: flatten the station list and read its fields.

Every operator here is a narrow transformation of the RAW table (a generator
plus projections), so it runs in the scan's stage with no shuffle except where
stations are collapsed to one row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surtidor.functions.keys import natural_key
from surtidor.functions.payload import element_fields, list_elements
from surtidor.functions.text import parse_decimal, strip_spaces
from surtidor.schemas import (
    ATTRIBUTE_KEYS,
    COORDINATE_KEYS,
    LIST_KEY,
    PRICE_COLUMNS,
    PRODUCTS,
    STATION_ID_KEY,
)

CAPTURE_COLUMNS = ["ingestion_id", "ingestion_ts"]


def list_items(raw: DataFrame, list_key: str = LIST_KEY) -> DataFrame:
    """One row per station-list item: capture id, capture time, ``pos`` and item text.

    A payload that does not parse, lacks the list or holds no array gives no
    rows; repeated RAW rows repeat their items.
    """
    return raw.select(
        *CAPTURE_COLUMNS,
        F.posexplode(list_elements("payload", list_key)).alias("pos", "element"),
    )


def parsed_items(
    raw: DataFrame,
    list_key: str = LIST_KEY,
    attribute_keys: dict[str, str] = ATTRIBUTE_KEYS,
    coordinate_keys: dict[str, str] = COORDINATE_KEYS,
    products: list[tuple[int, str, str]] = PRODUCTS,
) -> DataFrame:
    """Items with every field the loads read, as raw text in a struct ``f``.

    The element is parsed once for all keys, keeping only the keys asked for.
    """
    keys = [STATION_ID_KEY, *attribute_keys.values(), *coordinate_keys.values(), *[p[2] for p in products]]
    items = list_items(raw, list_key)
    return items.select(*CAPTURE_COLUMNS, "pos", element_fields("element", keys).alias("f"))


def respelled_items(raw: DataFrame, spellings: dict[str, str], list_key: str = LIST_KEY) -> DataFrame:
    """As :func:`parsed_items`; a key that an item lacks is read under its other spelling.

    ``spellings`` maps a key to that spelling. A key that is there counts, even with a null value.
    """
    keys = [STATION_ID_KEY, *[p[2] for p in PRODUCTS], *spellings.values()]
    items = list_items(raw, list_key).withColumn("f", element_fields("element", keys))
    for key, other in spellings.items():
        lacks = F.col("f")[key].isNull() & F.col("f")[other].isNotNull() & ~F.array_contains(F.json_object_keys("element"), key)
        items = items.withColumn("f", F.col("f").withField(f"`{key}`", F.when(lacks, F.col("f")[other]).otherwise(F.col("f")[key])))
    return items.select(*CAPTURE_COLUMNS, "pos", "f")


def flatten_stations(raw: DataFrame, list_key: str = LIST_KEY) -> DataFrame:
    """Lateral flatten: one row per list element with its id and JSON text.

    Columns: ingestion_id, ingestion_ts, pos, ideess (untrimmed; NULL when
    missing or JSON null), element (the item as JSON text, accents kept).
    """
    items = list_items(raw, list_key)
    ideess = element_fields("element", [STATION_ID_KEY])[STATION_ID_KEY]
    return items.select(*CAPTURE_COLUMNS, "pos", ideess.alias("ideess"), "element")


def _attributes(f, attribute_keys: dict[str, str]):
    return [strip_spaces(f[key]).alias(col) for col, key in attribute_keys.items()]


def _coordinates(f, coordinate_keys: dict[str, str]):
    return [parse_decimal(f[key], 10, 6).alias(col) for col, key in coordinate_keys.items()]


def extract_stations(raw: DataFrame, list_key: str = LIST_KEY, attribute_keys: dict[str, str] = ATTRIBUTE_KEYS) -> DataFrame:
    """Station attributes of every element that has a station id.

    Attributes are stripped of U+0020 at both ends, case and Unicode form kept.
    Columns: ingestion_id, ingestion_ts, pos, ideess, rotulo, direccion,
    municipio, provincia, ccaa.
    """
    items = parsed_items(raw, list_key, attribute_keys=attribute_keys)
    f = F.col("f")
    return items.select(
        *CAPTURE_COLUMNS, "pos", f[STATION_ID_KEY].alias("ideess"), *_attributes(f, attribute_keys)
    ).filter(F.col("ideess").isNotNull())


def normalize_decimals(df: DataFrame, columns: dict[str, tuple[int, int]]) -> DataFrame:
    """Convert decimal-comma text columns in place to exact decimals.

    ``columns`` maps a column name to (precision, scale); unreadable text
    becomes NULL (see :func:`surtidor.functions.parse_decimal`).
    """
    return df.withColumns({c: parse_decimal(c, p, s) for c, (p, s) in columns.items()})


def element_decimals(raw: DataFrame, list_key: str = LIST_KEY) -> DataFrame:
    """Coordinates and the three prices of every element as exact decimals.

    Columns: ingestion_id, ingestion_ts, pos, lat, lon (decimal(10,6)) and one
    decimal(10,3) column per product (gasoleo_a, gasolina_95, adblue).
    """
    items = parsed_items(raw, list_key)
    f = F.col("f")
    text = items.select(
        *CAPTURE_COLUMNS,
        "pos",
        *[f[key].alias(col) for col, key in COORDINATE_KEYS.items()],
        *[f[key].alias(PRICE_COLUMNS[name]) for _, name, key in PRODUCTS],
    )
    spec = {c: (10, 6) for c in COORDINATE_KEYS}
    spec.update({PRICE_COLUMNS[name]: (10, 3) for _, name, _ in PRODUCTS})
    return normalize_decimals(text, spec)


def unpivot_prices(raw: DataFrame, list_key: str = LIST_KEY, products: list[tuple[int, str, str]] = PRODUCTS) -> DataFrame:
    """Wide to long: exactly one row per element and product, NULL prices kept.

    The element is parsed once and the product rows come from one generator,
    so the payload is never re-read per product. Columns: ingestion_id,
    ingestion_ts, pos, ideess, product, price_eur_l.
    """
    return prices_of(parsed_items(raw, list_key, products=products), products)


def prices_of(items: DataFrame, products: list[tuple[int, str, str]] = PRODUCTS) -> DataFrame:
    """Long price rows of already parsed items (see :func:`parsed_items`)."""
    f = F.col("f")
    rows = F.array(*[F.struct(F.lit(name).alias("product"), parse_decimal(f[key], 10, 3).alias("price_eur_l")) for _, name, key in products])
    return items.select(*CAPTURE_COLUMNS, "pos", f[STATION_ID_KEY].alias("ideess"), F.inline(rows))


def valid_prices(prices: DataFrame) -> DataFrame:
    """Keep price rows that have both a station id and a readable price."""
    return prices.filter(F.col("ideess").isNotNull() & F.col("price_eur_l").isNotNull())


def station_sightings(raw: DataFrame, list_key: str = LIST_KEY) -> DataFrame:
    """Every element with a station id, with trimmed attributes and decimal coordinates."""
    return sightings_of(parsed_items(raw, list_key))


def sightings_of(items: DataFrame) -> DataFrame:
    """Station sightings of already parsed items (see :func:`parsed_items`)."""
    f = F.col("f")
    return items.select(
        *CAPTURE_COLUMNS,
        "pos",
        f[STATION_ID_KEY].alias("ideess"),
        *_attributes(f, ATTRIBUTE_KEYS),
        *_coordinates(f, COORDINATE_KEYS),
    ).filter(F.col("ideess").isNotNull())


def dedupe_stations(sightings: DataFrame) -> DataFrame:
    """Collapse sightings to one row per station, attributes as first seen.

    The first sighting is the least (ingestion_ts, ingestion_id, pos). It is
    picked with a ``min`` over a struct, a sorted aggregate with a
    map-side partial step, so a station seen in every capture never lands
    whole in one task.
    """
    attrs = [*ATTRIBUTE_KEYS, *COORDINATE_KEYS]
    first = F.min(F.struct("ingestion_ts", "ingestion_id", "pos", *attrs)).alias("first")
    return sightings.groupBy("ideess").agg(first).select("ideess", *[F.col("first")[a].alias(a) for a in attrs])


def assign_keys(df: DataFrame, natural: str = "ideess", name: str = "station_key") -> DataFrame:
    """Add a stable 64-bit surrogate key computed from the natural key alone."""
    return df.withColumn(name, natural_key(natural))
