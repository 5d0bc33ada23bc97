"""Pregnancy-level queries: milestone cohorts, care plans as of a milestone, ethnic group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natalstat.functions.periods import Period, resolve_period
from natalstat.operators import cohorts
from natalstat.sources.tables import Sources

# Default milestone for the registered cohort and care-plan queries: gestation day
# 203 (the 28-week continuity-of-carer milestone).
CONTINUITY_DAY = 203


def milestone_cohort_frame(src: Sources, rp: Period, day: int = CONTINUITY_DAY, lag: int = 0) -> DataFrame:
    return cohorts.milestone_cohort(src, rp, day, lag).select(
        "Person_ID_Mother", "UniqPregID", "OrgCodeProvider", "AntenatalAppDate", "GestAgeBooking", "milestone_date"
    )


def milestone_cohort(spark: SparkSession, source_dir: str, rp=None, day: int = CONTINUITY_DAY, lag: int = 0) -> DataFrame:
    """Pregnancies reaching gestation ``day`` in the month ``lag`` months before ``rp``."""
    rp = resolve_period(spark, source_dir, rp)
    return milestone_cohort_frame(Sources(spark, source_dir), rp, day, lag)


def care_plan_asof_frame(
    src: Sources, rp: Period, plan_type: str = "05", flag: str = "ContCarePathInd", day: int = CONTINUITY_DAY
) -> DataFrame:
    cohort = cohorts.milestone_cohort(src, rp, day, 0)
    plans = src.up_to("care_plans", rp)
    out = cohorts.plan_asof(cohort, plans, plan_type, flag, day)
    return out.select("Person_ID_Mother", "UniqPregID", "plan_date", "answer", "CareProfLID", "TeamLocalID")


def care_plan_asof(
    spark: SparkSession,
    source_dir: str,
    rp=None,
    plan_type: str = "05",
    flag: str = "ContCarePathInd",
    day: int = CONTINUITY_DAY,
) -> DataFrame:
    """Latest care-plan answer of one type recorded by the milestone, per milestone-cohort pregnancy."""
    rp = resolve_period(spark, source_dir, rp)
    return care_plan_asof_frame(Sources(spark, source_dir), rp, plan_type, flag, day)


# Ethnic category codes by published ethnic group, compared exactly as stored.
ETHNIC_GROUPS = {
    "White": ["A", "B", "C"],
    "Other": ["G", "R", "S"],
    "BAME": ["D", "E", "F", "H", "J", "K", "L", "M", "N", "P"],
}
ETHNIC_UNKNOWN = "Missing_Unknown"


def ethnic_group(column: str = "EthnicCategoryMother"):
    expr = None
    for group, codes in ETHNIC_GROUPS.items():
        cond = F.col(column).isin(codes)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr.otherwise(F.lit(ETHNIC_UNKNOWN))


def latest_mother_rows(src: Sources, rp: Period, mothers: DataFrame | None = None) -> DataFrame:
    """Latest demographic row per mother and provider up to the month, of all mothers or of those in ``mothers``."""
    history = src.up_to("mothers", rp)
    if mothers is not None:
        history = history.join(mothers.select("Person_ID_Mother").distinct(), "Person_ID_Mother", "left_semi")
    w = Window.partitionBy("Person_ID_Mother", "OrgCodeProvider").orderBy(
        F.col("RPStartDate").desc(), F.col("RecordNumber").desc(), F.col("MSD001_ID").desc()
    )
    return history.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


def ethnic_group_latest_frame(src: Sources, rp: Period) -> DataFrame:
    return latest_mother_rows(src, rp).select(
        "Person_ID_Mother", "OrgCodeProvider", "EthnicCategoryMother", ethnic_group().alias("ethnic_group")
    )


def ethnic_group_latest(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """Ethnic group per mother and provider from her latest demographic record up to the month."""
    rp = resolve_period(spark, source_dir, rp)
    return ethnic_group_latest_frame(Sources(spark, source_dir), rp)
