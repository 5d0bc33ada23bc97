"""The shared path from cohort rows to published measure rows.

A measure is a cohort with a unit key (a mother, a pregnancy or a baby), the
organisation codes it counts under, and Boolean numerator flags. From there:

* :func:`level_counts` counts distinct units again at every level (a woman seen by
  two providers counts once nationally);
* :func:`provider_counts` plus :func:`sum_rollup` count per provider, then add the
  provider counts up the hierarchy;
* :func:`with_rounding` adds disclosure-rounded counts and the rate.

Both counting paths first reduce to one row per unit and organisation (a shuffle on
a key that includes the unit id, so a provider holding a third of all rows still
spreads over every task), then aggregate with map-side partial sums.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalstat.functions.rounding import rate, round5

PROVIDER, NATIONAL = "Provider", "National"
SYSTEM_LEVEL, REGION_LEVEL, PEER_LEVEL = "Local Maternity System", "NHS England (Region)", "MBRRACE Grouping"
NATIONAL_CODE = "ALL"

MEASURE_COLUMNS = [
    "Org_Level",
    "Org_Code",
    "Indicator",
    "numerator",
    "denominator",
    "numerator_rounded",
    "denominator_rounded",
    "rate",
]


def _flag_cols(flags: Mapping[str, Column]) -> list[Column]:
    return [F.coalesce(c.cast("boolean"), F.lit(False)).cast("int").alias(f"_f_{i}") for i, c in enumerate(flags.values())]


def level_counts(
    cohort: DataFrame,
    unit: Sequence[str],
    levels: Sequence[tuple[str, Column]],
    flags: Mapping[str, Column],
    denominator: Column | None = None,
) -> DataFrame:
    """Distinct units per level and organisation, overall and with each flag.

    ``levels`` pairs a level name with the column giving the organisation code at that
    level (``F.lit('ALL')`` for national). A unit counts in the denominator when
    ``denominator`` holds on any of its rows (all rows by default) and in an
    indicator's numerator when the flag holds on any of its rows.
    Returns ``Org_Level, Org_Code, Indicator, numerator, denominator``; an
    organisation appears only if its denominator is positive.
    """
    names = list(flags)
    den = F.lit(True) if denominator is None else denominator
    lv = F.explode(
        F.array(*[F.struct(F.lit(name).alias("Org_Level"), code.cast("string").alias("Org_Code")) for name, code in levels])
    ).alias("_lv")
    rows = cohort.select(
        *[F.col(u) for u in unit],
        F.coalesce(den.cast("boolean"), F.lit(False)).cast("int").alias("_den"),
        *_flag_cols(flags),
        lv,
    ).select("*", "_lv.Org_Level", "_lv.Org_Code").drop("_lv")
    fcols = [f"_f_{i}" for i in range(len(names))]
    per_unit = rows.groupBy("Org_Level", "Org_Code", *unit).agg(
        F.max("_den").alias("_den"), *[F.max(c).alias(c) for c in fcols]
    ).where(F.col("_den") == 1)
    counts = per_unit.groupBy("Org_Level", "Org_Code").agg(
        F.count(F.lit(1)).alias("denominator"), *[F.sum(c).alias(c) for c in fcols]
    )
    return _unpivot(counts, names, ["Org_Level", "Org_Code", "denominator"])


def provider_counts(
    cohort: DataFrame,
    unit: Sequence[str],
    org: str,
    flags: Mapping[str, Column],
    denominator: Column | None = None,
) -> DataFrame:
    """Distinct units per organisation column ``org``: ``org, Indicator, numerator, denominator``."""
    counted = level_counts(cohort, unit, [(PROVIDER, F.col(org))], flags, denominator)
    return counted.select(F.col("Org_Code").alias(org), "Indicator", "numerator", "denominator")


def _unpivot(counts: DataFrame, names: Sequence[str], keep: Sequence[str]) -> DataFrame:
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("Indicator"), F.coalesce(F.col(f"_f_{i}"), F.lit(0)).cast("long").alias("numerator"))
                for i, name in enumerate(names)
            ]
        )
    ).alias("_ind")
    return counts.select(*keep, stacked).select(
        *[c for c in keep if c != "denominator"], "_ind.Indicator", "_ind.numerator", F.col("denominator").cast("long")
    )


def sum_rollup(
    counts: DataFrame,
    levels: Sequence[tuple[str, Column]],
    value_cols: Sequence[str] = ("numerator", "denominator"),
    keys: Sequence[str] = ("Indicator",),
) -> DataFrame:
    """Add provider counts up to each level.

    ``counts`` holds one row per provider (with any geography columns joined on);
    each level maps a row to its organisation code at that level. Rows whose code is
    null at a level do not count there.
    """
    lv = F.explode(
        F.array(*[F.struct(F.lit(name).alias("Org_Level"), code.cast("string").alias("Org_Code")) for name, code in levels])
    ).alias("_lv")
    rows = counts.select(*keys, *value_cols, lv).select("*", "_lv.Org_Level", "_lv.Org_Code").drop("_lv")
    return (
        rows.where(F.col("Org_Code").isNotNull())
        .groupBy("Org_Level", "Org_Code", *keys)
        .agg(*[F.sum(c).cast("long").alias(c) for c in value_cols])
    )


def with_rounding(df: DataFrame, scale: int = 100, decimals: int = 1) -> DataFrame:
    """Add rounded counts and the rate from the rounded counts."""
    return df.withColumn("numerator_rounded", round5("numerator")).withColumn(
        "denominator_rounded", round5("denominator")
    ).withColumn("rate", rate("numerator_rounded", "denominator_rounded", scale, decimals))
