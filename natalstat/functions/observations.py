"""Observation values recorded as text: lenient numbers and unit handling.

Observation values arrive as free text ('<1.0', 'n/a', '', long notes), so every
conversion goes through ``try_cast`` and junk becomes null instead of failing the
job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SNOMED CT observation codes used by the measures.
CO_READING = "251900003"  # carbon monoxide reading (ppm)
BMI = "60621009"  # body mass index
BODY_WEIGHT = "27113001"  # body weight
BODY_HEIGHT = "50373000"  # body height


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _try_double(col: Column) -> Column:
    return col.try_cast("double")


def number(value) -> Column:
    """Text as a double, null when it does not parse."""
    return _try_double(_c(value))


def ppm_unit(unit) -> Column:
    """True when the unit means parts per million.

    Keep letters only, upper-case, and require the first five characters to end in
    ``PPM``: 'ppm', ' PPM' and '[ppm]' qualify; 'parts per million' does not.
    """
    cleaned = F.upper(F.regexp_replace(_c(unit), "[^A-Za-z]", ""))
    return F.substring(cleaned, 1, 5).endswith("PPM")


def weight_kg(value, unit) -> Column:
    """Weight in kilograms: grams are divided by 1000, other units taken as kilograms."""
    v = _try_double(_c(value))
    return F.when(F.lower(F.trim(_c(unit))) == "g", v / 1000.0).otherwise(v)


def height_m(value, unit) -> Column:
    """Height in metres: cm / 100, inches x 0.0254, other units over 80 taken as cm."""
    v = _try_double(_c(value))
    u = F.lower(F.trim(_c(unit)))
    return (
        F.when(u == "cm", v / 100.0)
        .when(u == "in", v * 0.0254)
        .when(v > 80, v / 100.0)
        .otherwise(v)
    )


def round_half_up(value, decimals: int) -> Column:
    """Round half up on the decimal value a double prints as (2.675 -> 2.68)."""
    return F.round(_c(value).cast("decimal(30,10)"), decimals).cast("double")
