"""Queries about what providers sent: intake, submission flags, missing-value profile, activity.

Each record table is read once per query with a month filter at the scan. The
latest submission ids (one per provider and month) are broadcast; that list is
bounded by the number of providers, not by the size of the records.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natalstat.functions.periods import Period, resolve_period
from natalstat.functions.rounding import round5
from natalstat.operators.publish import NATIONAL, NATIONAL_CODE, PROVIDER, level_counts
from natalstat.operators.sizing import broadcast_small
from natalstat.operators.versions import latest_rows, latest_submission_ids
from natalstat.plans.common import in_month, upper_trim
from natalstat.sources import stores
from natalstat.sources.tables import RECORD_TABLES, ROW_ID, Sources

HEADER_COLUMNS = ("UniqSubmissionID", "OrgCodeProvider", "RPStartDate", "RPEndDate")


def expected_providers(src: Sources, rp: Period, months_back: int = 6) -> DataFrame:
    """Providers with a submission in the month or the ``months_back`` months before it."""
    return src.months("submissions", rp.shift(-months_back), rp).select("OrgCodeProvider").distinct()


def table_submission_flags_frame(src: Sources, rp: Period) -> DataFrame:
    """1 or 0 per expected provider and record table: did its latest submission send rows."""
    latest = latest_submission_ids(src.submissions, rp)
    sent = []
    for name in RECORD_TABLES:
        ids = src.month(name, rp).select("UniqSubmissionID").distinct()
        sent.append(
            ids.join(broadcast_small(latest), "UniqSubmissionID").select("OrgCodeProvider", F.lit(name).alias("source_table"))
        )
    sent_any = reduce(DataFrame.unionByName, sent).distinct().withColumn("_sent", F.lit(1))
    tables = F.explode(F.array(*[F.lit(t) for t in RECORD_TABLES])).alias("source_table")
    grid = expected_providers(src, rp).unionByName(latest.select("OrgCodeProvider")).distinct().select("OrgCodeProvider", tables)
    return grid.join(sent_any, ["OrgCodeProvider", "source_table"], "left").select(
        "OrgCodeProvider", "source_table", F.coalesce("_sent", F.lit(0)).cast("int").alias("submitted")
    )


def table_submission_flags(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    rp = resolve_period(spark, source_dir, rp)
    return table_submission_flags_frame(Sources(spark, source_dir), rp)


def field_missing_frame(src: Sources, rp: Period) -> DataFrame:
    """Rows and missing values per provider, record table and column of the latest submissions.

    One aggregation per table computes every column's null count at once; the wide
    result (one row per provider) is then unpivoted to one row per column.
    """
    parts = []
    for name in RECORD_TABLES:
        df = latest_rows(src.table(name), src.submissions, rp)
        columns = [c for c in df.columns if c not in HEADER_COLUMNS]
        row_id = ROW_ID[name]
        agg = df.groupBy("OrgCodeProvider").agg(
            F.count(row_id).alias("denominator"),
            *[F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(f"m_{i}") for i, c in enumerate(columns)],
        )
        stacked = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m_{i}").alias("missing")) for i, c in enumerate(columns)])
        ).alias("_c")
        parts.append(
            agg.select("OrgCodeProvider", "denominator", stacked).select(
                "OrgCodeProvider",
                F.lit(name).alias("source_table"),
                "_c.column_name",
                F.col("denominator").cast("long").alias("denominator"),
                F.col("_c.missing").cast("long").alias("missing"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def field_missing_profile(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    rp = resolve_period(spark, source_dir, rp)
    return field_missing_frame(Sources(spark, source_dir), rp)


def classify_rows(src: Sources, name: str, rp: Period) -> DataFrame:
    """The month's rows of one record table with an intake status and a rejection reason.

    Rejected: the submission id is unknown, its provider or month differs from the
    row's, or the row's month end is wrong. Superseded: a valid row of a submission
    that is not its provider's newest for the month. Accepted: the rest.
    """
    header = src.submissions.select(
        "UniqSubmissionID",
        F.col("OrgCodeProvider").alias("_h_org"),
        F.col("RPStartDate").alias("_h_start"),
    )
    newest = (
        src.submissions.groupBy("OrgCodeProvider", "RPStartDate")
        .agg(F.max("UniqSubmissionID").alias("_newest"))
        .withColumnRenamed("OrgCodeProvider", "_n_org")
        .withColumnRenamed("RPStartDate", "_n_start")
    )
    rows = src.month(name, rp).join(broadcast_small(header), "UniqSubmissionID", "left")
    rows = rows.join(
        broadcast_small(newest), (rows._h_org == newest._n_org) & (rows._h_start == newest._n_start), "left"
    )
    reason = (
        F.when(F.col("_h_org").isNull(), F.lit("unknown submission"))
        .when(~F.col("_h_org").eqNullSafe(F.col("OrgCodeProvider")), F.lit("provider differs from submission"))
        .when(~F.col("_h_start").eqNullSafe(F.col("RPStartDate")), F.lit("period differs from submission"))
        .when(~F.col("RPEndDate").eqNullSafe(F.last_day("RPStartDate")), F.lit("period end is not the month end"))
    )
    status = (
        F.when(reason.isNotNull(), F.lit("rejected"))
        .when(F.col("UniqSubmissionID") == F.col("_newest"), F.lit("accepted"))
        .otherwise(F.lit("superseded"))
    )
    return rows.withColumn("reject_reason", reason).withColumn("status", status).drop(
        "_h_org", "_h_start", "_n_org", "_n_start", "_newest"
    )


def submission_intake_frame(src: Sources, rp: Period, store_dir: str | None = None) -> DataFrame:
    """Classify one month's record rows; with ``store_dir``, also store them.

    Accepted rows go to ``<store_dir>/accepted/<table>`` and rejected rows with their
    reason to ``<store_dir>/quarantine/<table>``, both partitioned by month and
    replacing only this month, so a rerun or restart leaves the same tables.
    Returns the row counts per table, provider and status.
    """
    counts = []
    for name in RECORD_TABLES:
        classified = classify_rows(src, name, rp)
        if store_dir is not None:
            accepted = classified.where(F.col("status") == "accepted").drop("status", "reject_reason")
            stores.period_overwrite(accepted, os.path.join(store_dir, "accepted", name), rp)
            rejected = classified.where(F.col("status") == "rejected").drop("status")
            stores.period_overwrite(rejected, os.path.join(store_dir, "quarantine", name), rp)
        counts.append(
            classified.groupBy("OrgCodeProvider", "status")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("source_table"), "OrgCodeProvider", "status", "rows")
        )
    return reduce(DataFrame.unionByName, counts)


def submission_intake(spark: SparkSession, source_dir: str, rp=None, store_dir: str | None = None) -> DataFrame:
    """Intake of one month: store accepted rows, quarantine rejected ones, count by status.

    The store folder defaults to the session's store root (see
    :func:`natalstat.sources.stores.store_root`).
    """
    rp = resolve_period(spark, source_dir, rp)
    if store_dir is None:
        store_dir = os.path.join(stores.store_root(spark), "intake")
    return submission_intake_frame(Sources(spark, source_dir), rp, store_dir)


def provider_activity_frame(src: Sources, rp: Period) -> DataFrame:
    """Rounded women booked, babies born and women delivered per provider with bookings.

    ``providers`` repeats the number of such providers on every row; the rows are
    one per provider, so the window that counts them is small.
    """
    bookings = (
        latest_rows(src.bookings, src.submissions, rp)
        .where(in_month("AntenatalAppDate", rp))
        .groupBy("OrgCodeProvider")
        .agg(F.countDistinct("Person_ID_Mother").alias("bookings"))
    )
    babies = latest_rows(src.babies, src.submissions, rp).where(in_month("PersonBirthDateBaby", rp))
    births = babies.groupBy("OrgCodeProvider").agg(F.countDistinct("Person_ID_Baby").alias("births"))
    labours = latest_rows(src.labours, src.submissions, rp)
    delivered = labours.join(
        babies.select("LabourDeliveryID", "UniqSubmissionID").distinct(), ["LabourDeliveryID", "UniqSubmissionID"], "left_semi"
    )
    deliveries = delivered.groupBy("OrgCodeProvider").agg(F.countDistinct("Person_ID_Mother").alias("deliveries"))
    out = bookings.where(F.col("bookings") > 0).join(births, "OrgCodeProvider", "left").join(deliveries, "OrgCodeProvider", "left")
    return out.select(
        "OrgCodeProvider",
        round5("bookings").alias("bookings"),
        round5(F.coalesce("births", F.lit(0))).alias("births"),
        round5(F.coalesce("deliveries", F.lit(0))).alias("deliveries"),
        F.count(F.lit(1)).over(Window.partitionBy()).cast("long").alias("providers"),
    )


def provider_activity(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    rp = resolve_period(spark, source_dir, rp)
    return provider_activity_frame(Sources(spark, source_dir), rp)


# Care plan types counted: the published name and the plan type code (None = any type).
CARE_PLAN_TYPES = {"Any": None, "Antenatal": "05", "Birth": "06", "Postpartum": "07"}


def care_plan_counts_frame(src: Sources, rp: Period) -> DataFrame:
    """Women with continuity (CoC) and personalised (PCP) care plans dated in the month.

    Counted per provider and nationally (each woman once); only positive counts.
    """
    plans = latest_rows(src.care_plans, src.submissions, rp).where(in_month("CarePlanDate", rp))
    flags = {}
    for prefix, column in (("CoC", "ContCarePathInd"), ("PCP", "MatPersCarePlanInd")):
        yes = upper_trim(column) == "Y"
        for label, code in CARE_PLAN_TYPES.items():
            flags[f"{prefix}_{label}"] = yes if code is None else yes & (F.col("CarePlanType") == code)
    levels = [(PROVIDER, F.col("OrgCodeProvider")), (NATIONAL, F.lit(NATIONAL_CODE))]
    counted = level_counts(plans, ["Person_ID_Mother"], levels, flags)
    return counted.where(F.col("numerator") > 0).select(
        "Org_Level", "Org_Code", F.col("Indicator").alias("Measure"), F.col("numerator").alias("Final_value")
    )


def care_plan_counts(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    rp = resolve_period(spark, source_dir, rp)
    return care_plan_counts_frame(Sources(spark, source_dir), rp)
