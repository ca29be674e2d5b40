"""Position keys: ``<icao>_<timestamp>`` with the timestamp's shortest decimal text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fractional digits tried when looking for the shortest text that reads back as the
# same double; epoch seconds need at most seven.
_MAX_FRACTION_DIGITS = 10


def shortest_decimal_text(x: Column) -> Column:
    """Plain decimal text of a double, the shortest that reads back as the same value,
    with at least one fractional digit: 1698796800.05 -> '1698796800.05',
    1698796805 -> '1698796805.0'.

    Spark's own cast prints exponents ('1.69879680005E9'), so this rounds the value to
    1, 2, ... fractional digits and keeps the first that round-trips.
    """
    exact = x.try_cast("decimal(38,18)")
    candidates = []
    for digits in range(1, _MAX_FRACTION_DIGITS + 1):
        rounded = F.round(exact, digits)
        candidates.append(F.when(rounded.cast("double") == x, rounded.cast("string")))
    return F.when(~F.isnan(x), F.coalesce(*candidates, x.cast("string")))


def position_id(icao: Column, timestamp: Column) -> Column:
    """Key of a served position; NULL when either part is NULL."""
    return F.concat(icao, F.lit("_"), shortest_decimal_text(timestamp))
