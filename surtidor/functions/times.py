"""Calendar fields of capture instants in an explicit zone.

Instants are stored as UTC timestamps. Dates and times of day are taken from
the wall-clock time in a named zone, computed with ``convert_timezone`` on a
zone-less timestamp, so results do not depend on the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_time(ts: Column | str, zone: str = "UTC") -> Column:
    """The wall-clock time of an instant in ``zone``, as a zone-less timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(None, F.lit(zone), col.cast("timestamp_ntz"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant (the date partition of the tables)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86_400).cast("int"))
