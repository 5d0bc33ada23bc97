"""Pregnancy cohorts followed over time: milestones and as-of joins.

A pregnancy is (``Person_ID_Mother``, ``UniqPregID``). Gestation on a date d is
``GestAgeBooking + (d - AntenatalAppDate)`` days, taken from the chosen booking.
All joins here are equi-joins on the pregnancy key with the date condition as a
residual, so Spark shuffles both sides on the pregnancy and the hot provider's
rows spread across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalstat.functions.periods import Period
from natalstat.operators.versions import pick_latest
from natalstat.sources.tables import Sources

PREGNANCY = ("Person_ID_Mother", "UniqPregID")


def gestation_on(day_col: Column) -> Column:
    """Gestation in days on ``day_col`` from the booking's date and gestation at booking."""
    return F.col("GestAgeBooking") + F.datediff(day_col, F.col("AntenatalAppDate"))


def latest_booking(bookings: DataFrame, order_extra: Sequence[str] = ("RecordNumber", "MSD101_ID")) -> DataFrame:
    """One booking row per pregnancy: latest appointment, then record number, then row id."""
    w = Window.partitionBy(*PREGNANCY).orderBy(
        F.col("AntenatalAppDate").desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in order_extra]
    )
    return bookings.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


def milestone_cohorts(src: Sources, months: Sequence[Period], day: int) -> DataFrame:
    """The :func:`milestone_cohort` of each of ``months`` in one plan; ``RPStartDate`` tells them apart."""
    rows = src.months("bookings", min(months), max(months)).where(
        F.col("RPStartDate").isin(*[m.start for m in months]) & (F.col("GestAgeBooking") > 0) & F.col("AntenatalAppDate").isNotNull()
    )
    order = [F.col(c).desc_nulls_last() for c in ("AntenatalAppDate", "RecordNumber", "MSD101_ID")]
    milestone = F.date_add(F.col("AntenatalAppDate"), F.lit(day) - F.col("GestAgeBooking"))
    return pick_latest(rows, ["RPStartDate", *PREGNANCY], order).withColumn("milestone_date", milestone).where(
        F.col("milestone_date").between(F.col("RPStartDate"), F.last_day("RPStartDate"))
        & (F.col("DischargeDateMatService").isNull() | (F.col("DischargeDateMatService") > F.col("milestone_date")))
    )


def milestone_cohort(src: Sources, rp: Period, day: int, lag: int = 0) -> DataFrame:
    """Pregnancies reaching gestation ``day`` in month L = ``rp`` minus ``lag`` months.

    Among month L's booking rows with a positive gestation at booking, take the latest
    per pregnancy first; then keep it when the milestone date falls in month L and the
    pregnancy was not discharged on or before the milestone. Choosing before testing
    means a newer booking can move a pregnancy out of the cohort.
    """
    return milestone_cohorts(src, [rp.shift(-lag)], day)


def plan_asof(
    cohort: DataFrame,
    care_plans: DataFrame,
    plan_type: str,
    flag: str,
    day: int,
    keep_ties: bool = False,
) -> DataFrame:
    """Latest plan of one type with an answer recorded by gestation ``day``, per cohort pregnancy.

    Candidate plans share the pregnancy, have the type, a non-null ``flag`` and were
    dated at or before gestation ``day`` (measured from the cohort's booking). The
    latest plan date wins, then the highest record number and row id, so a later 'N'
    overrides an earlier 'Y'. Cohort pregnancies without a candidate keep null plan
    columns. ``keep_ties`` keeps every plan tied on date and record number.
    """
    plans = care_plans.where((F.col("CarePlanType") == plan_type) & F.col(flag).isNotNull()).select(
        *PREGNANCY,
        F.col("CarePlanDate").alias("plan_date"),
        F.col(flag).alias("_flag"),
        F.col("RecordNumber").alias("_plan_rn"),
        F.col("MSD102_ID").alias("_plan_id"),
        F.col("CareProfLID"),
        F.col("TeamLocalID"),
    )
    base = cohort.select(*PREGNANCY, "AntenatalAppDate", "GestAgeBooking")
    cond = [base[k] == plans[k] for k in PREGNANCY] + [
        (base.GestAgeBooking + F.datediff(plans.plan_date, base.AntenatalAppDate)) <= F.lit(day)
    ]
    cand = base.join(plans, cond, "inner").select(
        *[base[k] for k in PREGNANCY], "plan_date", "_flag", "_plan_rn", "_plan_id", "CareProfLID", "TeamLocalID"
    )
    order = [F.col("plan_date").desc(), F.col("_plan_rn").desc()]
    fn = F.rank() if keep_ties else F.row_number()
    if not keep_ties:
        order.append(F.col("_plan_id").desc())
    w = Window.partitionBy(*PREGNANCY).orderBy(*order)
    best = cand.withColumn("_n", fn.over(w)).where("_n = 1").drop("_n")
    out = cohort.select(*PREGNANCY).join(best, list(PREGNANCY), "left")
    return out.select(
        *PREGNANCY, "plan_date", F.upper(F.col("_flag")).alias("answer"), "CareProfLID", "TeamLocalID", "_plan_rn", "_plan_id"
    )
