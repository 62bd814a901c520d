"""Surrogate keys for the GOLD dimensions.

Keys are pure functions of the natural value, so every run, cluster and scale
gives a station the same key, no lookup of existing keys is needed, and new rows
can be keyed in parallel without a sequence.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def natural_key(value: Column | str) -> Column:
    """64-bit key of a text id: the first 15 hex digits of its MD5, as a bigint.

    The same bytes always give the same key; 60 bits make a collision between
    distinct ids vanishingly unlikely, and the grain checks detect one.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.conv(F.substring(F.md5(col), 1, 15), 16, 10).cast("bigint")


def time_key(ts: Column | str) -> Column:
    """Key of a capture instant: its microseconds since the epoch (exactly unique)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(col)


def latest_cheapest_order(ts: Column | str, price: Column | str) -> Column:
    """An order key for "latest time first, then smallest price", as one decimal.

    ``ts`` microseconds times 10^11 plus (10^10 minus the price in
    thousandths): the greatest key is the latest time and, among rows at that
    time, the smallest price. Prices of decimal(10,3) span fewer than 10^11
    thousandths, so the parts never overlap. Being one fixed-width value, it
    lets ``max_by`` run as a hash aggregate instead of a sort.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    p = F.col(price) if isinstance(price, str) else price
    wide = "decimal(38,0)"
    micros = F.unix_micros(t).cast(wide)
    thousandths = (p * F.lit(1000)).cast(wide)
    return micros * F.lit(10**11).cast(wide) + (F.lit(10**10).cast(wide) - thousandths)
