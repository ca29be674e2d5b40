"""Number parsing, rounding and the CO2 formula as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written wholly as text: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Fuel burn to CO2: kilograms of jet fuel per US gallon, kilograms of CO2 per
# kilogram of fuel, and kilograms per US short ton.
FUEL_KG_PER_GALLON = 3.04
CO2_KG_PER_FUEL_KG = 3.15
KG_PER_SHORT_TON = 907.185

# Every served position stands for one snapshot interval of flight.
SECONDS_PER_POSITION = 5


def decimal_text_to_double(c: Column) -> Column:
    """``c`` as a double when its whole text is a decimal number, else NULL.

    ``'ground'``, ``'12d'``, ``' 100'`` and ``'NaN'`` all give NULL; a plain cast
    would accept some of them or fail under ANSI mode.
    """
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL so that it never wins a max or a comparison."""
    return F.when(~F.isnan(c), c)


def round2(c: Column) -> Column:
    """Round to two decimals by the exact binary value of the double.

    ``format_number`` rounds the exact value half-even, which is what Python's
    ``round(x, 2)`` does; Spark's ``round`` and ``bround`` round the shortest decimal
    text instead and differ at values such as 54 * 5 / 3600.
    """
    return F.regexp_replace(F.format_number(c, 2), ",", "").cast("double")


def hours_from_positions(n: Column) -> Column:
    """Hours flown for ``n`` positions, five seconds each, rounded to 2 decimals."""
    return round2((n * F.lit(SECONDS_PER_POSITION)) / F.lit(3600))


def co2_tons(hours: Column, galph: Column) -> Column:
    """US short tons of CO2 for ``hours`` at ``galph`` gallons per hour, rounded.

    Evaluated left to right as hours * galph * 3.04 * 3.15 / 907.185.
    """
    return round2(
        hours * galph * F.lit(FUEL_KG_PER_GALLON) * F.lit(CO2_KG_PER_FUEL_KG) / F.lit(KG_PER_SHORT_TON)
    )


def co2_when_known(hours: Column, aircraft_type: Column, galph: Column) -> Column:
    """CO2 only when the rounded hours are positive, the type is known and the rate positive."""
    usable = (hours > 0) & aircraft_type.isNotNull() & (aircraft_type != "") & (galph > 0)
    return F.when(usable, co2_tons(hours, galph))
