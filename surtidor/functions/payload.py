"""Expressions over capture documents.

A capture document is a JSON object whose station list is an array under one
key. The list is split into element texts first and each element is read
separately, so one malformed element (a bare string, a null) never hides the
other stations of its capture.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surtidor.schemas import LIST_KEY

_BOM = "﻿"


def is_one_document(text: Column | str) -> Column:
    """Whether the text is exactly one JSON value: nothing cut off and nothing after it."""
    col = F.col(text) if isinstance(text, str) else text
    # The text's own checksum follows it as a second array item, and only a single value leaves it in that place.
    mark = F.xxhash64(col).cast("string")
    return F.coalesce(F.get_json_object(F.concat(F.lit("["), col, F.lit(","), mark, F.lit("]")), "$[1]") == mark, F.lit(False))


def _list_of(col: Column, list_key: str, item: T.DataType) -> Column:
    schema = T.StructType([T.StructField(list_key, T.ArrayType(item))])
    return F.from_json(col, schema, {"mode": "PERMISSIVE"})[list_key]


def list_size(payload: Column | str, list_key: str = LIST_KEY) -> Column:
    """Length of a document's station list, NULL where :func:`list_elements` is."""
    col = F.col(payload) if isinstance(payload, str) else payload
    return F.when(is_one_document(col), F.array_size(_list_of(col, list_key, T.StringType()))).cast("bigint")


def list_elements(payload: Column | str, list_key: str = LIST_KEY) -> Column:
    """The station list of a document as an array of element JSON texts.

    A string keeps its quotes and a JSON null is the text ``null``. The result is
    NULL when the payload does not parse, lacks the key, or the value is not an
    array; keys match exactly and case-sensitively.
    """
    col = F.col(payload) if isinstance(payload, str) else payload
    # Read as text, a string item loses its quotes and may then look like another item. Such
    # lists are rare: only a document that may hold one is read again with the items' types.
    items = F.try_variant_get(F.try_parse_json(col), f"$['{list_key}']", "array<variant>")
    typed = F.transform(items, lambda v: F.coalesce(F.to_json(v), F.lit("null")))
    brace_in_quotes = F.contains(col, F.lit('"{')) | F.contains(col, F.lit('"\\u007'))

    def exact(texts: Column) -> Column:
        objects = F.forall(texts, lambda t: F.coalesce(F.startswith(t, F.lit("{")), F.lit(False)))
        return F.when(texts.isNull() | (objects & ~brace_in_quotes), texts).otherwise(F.coalesce(typed, texts))

    # The one-item array lets the parsed list be used several times but computed once.
    once = F.transform(F.array(_list_of(col, list_key, T.StringType())), exact)
    return F.when(is_one_document(col), F.get(once, F.lit(0)))


def element_fields(element: Column | str, keys: list[str]) -> Column:
    """Parse one element text into a struct of the given keys, all as text.

    A missing key or JSON null gives NULL; a non-string value keeps its JSON
    text. Keys match exactly. An element that is no object has no fields.
    """
    col = F.col(element) if isinstance(element, str) else element
    schema = T.StructType([T.StructField(k, T.StringType()) for k in keys])
    return F.from_json(F.when(F.startswith(col, F.lit("{")), col), schema, {"mode": "PERMISSIVE"})


def strip_bom(text: Column | str) -> Column:
    """The text without one leading byte-order mark (U+FEFF); otherwise unchanged."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(F.startswith(col, F.lit(_BOM)), F.substring(col, 2, 1 << 30)).otherwise(col)


def clean_document(body: Column | str) -> Column:
    """A landed file's document: one leading byte-order mark and outer white space removed."""
    return F.btrim(strip_bom(body), F.lit(" \t\n\x0b\f\r"))


def document_list_size(document: Column | str, list_key: str = LIST_KEY) -> tuple[Column, Column, Column]:
    """Validity parts of a document: (parses as an object, list length, reason).

    Returns three columns: whether the text parses as one JSON object (a
    duplicate key counts as not parsing), the length of the array under
    ``list_key`` (NULL when missing, null or not an array) and the rejection
    reason for a document ('bad_json', 'no_list' or NULL when valid).
    """
    col = F.col(document) if isinstance(document, str) else document
    keys = F.json_object_keys(col)
    is_object = F.coalesce(is_one_document(col) & (F.size(keys) == F.size(F.array_distinct(keys))), F.lit(False))
    size = list_size(col, list_key)
    reason = F.when(~is_object, F.lit("bad_json")).when(size.isNull(), F.lit("no_list"))
    return is_object, size, reason
