"""Queries over organisations and the submission header.

These read the reference tables (organisations and their links, annual delivery
totals) and the submission header, all of which hold one row per organisation or
per provider and month: they stay small as the record tables grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalstat.functions.periods import lookback_window, resolve_period
from natalstat.operators import organisations as orgs
from natalstat.operators import versions
from natalstat.sources.tables import Sources


def latest_submissions(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """Latest submission of each provider for the month and the provider it counts under."""
    rp = resolve_period(spark, source_dir, rp)
    src = Sources(spark, source_dir)
    return versions.latest_submissions(src.submissions, src.org_links, rp)


def successor_closure(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """Each predecessor trust mapped to the final successor at the end of its merger chain."""
    rp = resolve_period(spark, source_dir, rp)
    return orgs.successor_closure(spark, Sources(spark, source_dir).org_links, rp)


def org_hierarchy(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """Site, trust, local maternity system and region valid at the end of the month."""
    rp = resolve_period(spark, source_dir, rp)
    src = Sources(spark, source_dir)
    return orgs.org_hierarchy(src.org_units, src.org_links, rp)


def hierarchy_duplicate_check(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """Trusts with more than one hierarchy row at trust level; empty when the check passes."""
    rp = resolve_period(spark, source_dir, rp)
    src = Sources(spark, source_dir)
    return orgs.hierarchy_duplicate_check(src.org_units, src.org_links, rp)


def peer_group_asof(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """Peer group of each open trust at the end of the month."""
    rp = resolve_period(spark, source_dir, rp)
    src = Sources(spark, source_dir)
    return orgs.peer_group_asof(src.org_units, src.org_links, rp)


def org_names(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """Display names of the organisations that submitted for the month."""
    rp = resolve_period(spark, source_dir, rp)
    src = Sources(spark, source_dir)
    codes = src.month("submissions", rp).select(F.col("OrgCodeProvider").alias("org_code"))
    return orgs.org_names(src.org_units, codes, rp)


def expected_deliveries(spark: SparkSession, source_dir: str, rp=None, back: int = 2, length: int = 3) -> DataFrame:
    """Expected deliveries per merged provider over a look-back window.

    The annual hospital delivery total of the window's financial year, scaled by the
    window's day count over 365 and floored. Annual rows count under the merged
    provider of their organisation; the total is added once per submission that maps to
    it (two predecessors submitting separately double it, and so does a resubmission, as published).
    """
    rp = resolve_period(spark, source_dir, rp)
    return expected_volume(Sources(spark, source_dir), rp, back, length)


def expected_volume(src: Sources, rp, back: int, length: int) -> DataFrame:
    """``merged_provider, window_days, expected`` for a look-back window of ``rp``."""
    window = lookback_window(rp, back, length)
    submitters = src.month("submissions", rp).select("OrgCodeProvider")
    submitters = orgs.merged_provider_map(src.org_links, submitters, rp)
    annual = src.annual_deliveries.where(
        (F.col("org_level") == "Provider") & (F.col("Fyear") == window.first.financial_year)
    ).select("org_code", "TotalDeliveries_HES")
    annual = orgs.merged_provider_map(src.org_links, annual, rp, column="org_code").groupBy("merged_provider").agg(
        F.sum("TotalDeliveries_HES").alias("annual")
    )
    joined = submitters.join(annual, "merged_provider", "left")
    return joined.groupBy("merged_provider").agg(
        F.lit(window.days).cast("int").alias("window_days"),
        F.floor(F.coalesce(F.sum("annual"), F.lit(0)) * F.lit(window.days) / F.lit(365)).cast("long").alias("expected"),
    )


def submission_coverage(spark: SparkSession, source_dir: str, rp=None, months_back: int = 6) -> DataFrame:
    """Providers expected for the month (seen in it or the six months before) and whether they submitted."""
    rp = resolve_period(spark, source_dir, rp)
    src = Sources(spark, source_dir)
    seen = src.months("submissions", rp.shift(-months_back), rp)
    return seen.groupBy("OrgCodeProvider").agg(
        F.max(F.when(F.col("RPStartDate") == F.lit(rp.start), 1).otherwise(0)).cast("int").alias("submitted"),
        F.max("RPStartDate").alias("last_period"),
    )
