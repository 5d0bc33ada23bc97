"""Disclosure rounding, rates and value formatting as native Spark expressions.

All arithmetic here is exact integer arithmetic, so results do not depend on
floating-point artefacts: a rate of 115 / 400 per cent is 28.75, which rounds half
up to 28.8.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _div(a: Column, b: Column) -> Column:
    """Exact integer division of non-negative longs."""
    a = a.cast("long")
    b = b.cast("long")
    return ((a - a % b) / b).cast("long")


def round5(count) -> Column:
    """Round a count for publication.

    0 stays 0, 1 to 7 become 5, anything else goes to the nearest multiple of 5 with
    halves rounded up; null stays null.
    """
    n = _col(count).cast("long")
    return (
        F.when(n.isNull(), F.lit(None).cast("long"))
        .when(n.between(1, 7), F.lit(5).cast("long"))
        .otherwise(_div(n + 2, F.lit(5)) * 5)
        .cast("long")
    )


def round5_or_zero(count) -> Column:
    """Variant used by roll-ups that add rounded providers: 1 and 2 become 0."""
    n = _col(count).cast("long")
    return F.when(n.isNull(), F.lit(None).cast("long")).otherwise(_div(n + 2, F.lit(5)) * 5).cast("long")


def rate(numerator, denominator, scale: int = 100, decimals: int = 1) -> Column:
    """``scale * numerator / denominator`` rounded half up to ``decimals`` places.

    Null when the denominator is 0 or null. Exact for non-negative integer counts:
    ``floor((2 * scale * 10^decimals * n + d) / (2 * d)) / 10^decimals``.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    factor = scale * 10**decimals
    scaled = _div(F.lit(2 * factor).cast("long") * n + d, F.lit(2).cast("long") * d)
    value = scaled.cast("double") / F.lit(float(10**decimals))
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("double")).otherwise(value)


def format_number(value) -> Column:
    """Text of a number as published: null prints ``0`` and a trailing ``.0`` is dropped."""
    text = _col(value).cast("string")
    return F.coalesce(F.regexp_replace(text, r"\.0$", ""), F.lit("0"))


def format_decimal(value) -> Column:
    """Text of a number keeping one decimal place (``80.0``); null prints ``0``."""
    v = _col(value).cast("double")
    return F.coalesce(F.format_string("%.1f", v), F.lit("0"))
