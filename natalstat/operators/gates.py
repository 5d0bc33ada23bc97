"""Data-quality thresholds and provider gates.

A data-quality measure passes when the ratio of its rounded counts, taken to 3
decimal places, lies within its bounds. A rate is published for a provider only when
every prerequisite measure passes; failed providers also leave the roll-ups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASS, FAIL = "Pass", "Fail"


@dataclass(frozen=True)
class Bounds:
    """Pass range of a ratio; ``None`` leaves a side open."""

    minimum: float | None = None
    maximum: float | None = None
    inclusive: bool = True


def ratio_3dp(numerator: Column, denominator: Column) -> Column:
    """Ratio rounded half up to 3 decimal places, exact for integer counts; null for a zero denominator."""
    n, d = numerator.cast("long"), denominator.cast("long")
    scaled = (F.lit(2000).cast("long") * n + d)
    q = ((scaled - scaled % (F.lit(2).cast("long") * d)) / (F.lit(2).cast("long") * d)).cast("long")
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("double")).otherwise(q.cast("double") / 1000.0)


def threshold_pass(numerator: Column, denominator: Column, bounds: Bounds) -> Column:
    """True when the counts pass the bounds.

    Besides the ratio test, a positive numerator over a zero denominator passes
    when there is no maximum, and a zero numerator over a positive denominator
    passes when there is no minimum.
    """
    r = ratio_3dp(numerator, denominator)
    lo_ok = F.lit(True) if bounds.minimum is None else (r >= bounds.minimum if bounds.inclusive else r > bounds.minimum)
    hi_ok = F.lit(True) if bounds.maximum is None else (r <= bounds.maximum if bounds.inclusive else r < bounds.maximum)
    in_range = F.coalesce(lo_ok & hi_ok & r.isNotNull(), F.lit(False))
    n, d = numerator, denominator
    extra = F.lit(False)
    if bounds.maximum is None:
        extra = extra | ((n > 0) & (d == 0))
    if bounds.minimum is None:
        extra = extra | ((n == 0) & (d > 0))
    return in_range | F.coalesce(extra, F.lit(False))


def threshold_pass_columns(numerator: Column, denominator: Column, minimum: Column, maximum: Column, inclusive: Column) -> Column:
    """:func:`threshold_pass` with the bounds held in columns (a joined rules table)."""
    r = ratio_3dp(numerator, denominator)
    lo_ok = minimum.isNull() | F.when(inclusive, r >= minimum).otherwise(r > minimum)
    hi_ok = maximum.isNull() | F.when(inclusive, r <= maximum).otherwise(r < maximum)
    in_range = F.coalesce(lo_ok & hi_ok & r.isNotNull(), F.lit(False))
    extra = (maximum.isNull() & (numerator > 0) & (denominator == 0)) | (minimum.isNull() & (numerator == 0) & (denominator > 0))
    return in_range | F.coalesce(extra, F.lit(False))


def provider_gate(results: DataFrame, prerequisites: Mapping[str, Sequence[str]], org_col: str = "Org_Code") -> DataFrame:
    """Per organisation and rate: passes when every prerequisite measure is present and passed.

    ``results`` holds ``org_col, Indicator, Result`` for the data-quality measures;
    the prerequisite map is a fixed literal, so exploding it is small.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(rate).alias("Rate"), F.lit(m).alias("Indicator")) for rate, ms in prerequisites.items() for m in ms])
    ).alias("_p")
    need = results.select(org_col).distinct().select(org_col, pairs).select(org_col, "_p.Rate", "_p.Indicator")
    joined = need.join(results.select(org_col, "Indicator", "Result"), [org_col, "Indicator"], "left")
    return joined.groupBy(org_col, "Rate").agg(
        F.bool_and(F.coalesce(F.col("Result") == PASS, F.lit(False))).alias("gate_pass")
    )
