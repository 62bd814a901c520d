"""Column expressions shared by the jobs: all built from Spark's own functions."""

from surtidor.functions.keys import latest_cheapest_order, natural_key, time_key
from surtidor.functions.payload import (
    clean_document,
    document_list_size,
    element_fields,
    list_elements,
    strip_bom,
)
from surtidor.functions.text import exact_mean, parse_decimal, strip_spaces
from surtidor.functions.times import utc_date, wall_time

__all__ = [
    "clean_document",
    "document_list_size",
    "element_fields",
    "exact_mean",
    "latest_cheapest_order",
    "list_elements",
    "natural_key",
    "parse_decimal",
    "strip_bom",
    "strip_spaces",
    "time_key",
    "utc_date",
    "wall_time",
]
