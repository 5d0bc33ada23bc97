"""Registers, comparisons and lookups over all submissions: what a data team keeps beside the monthly figures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natalstat.functions.periods import Period, resolve_period
from natalstat.functions.rounding import round5
from natalstat.operators import organisations as orgs
from natalstat.operators.cohorts import PREGNANCY
from natalstat.operators.sizing import broadcast_small
from natalstat.operators.versions import pick_latest
from natalstat.plans.common import in_month
from natalstat.sources import stores
from natalstat.sources.tables import RECORD_TABLES, ROW_ID, Sources

# The columns that hold clinical codes, by table.
CODE_FIELDS = {
    "contact_activities": ("FindingCode", "ObsCode"),
    "labour_activities": ("ProcedureCode", "FindingCode", "ObsCode", "GenitalTractTraumaticLesion"),
    "baby_activities": ("ObsCode",),
    "mother_records": ("FindingCode", "ObsCode", "Diag", "PrevDiag", "Situation"),
}
SERIES_EXTENDED = "2023-04-01"
_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _newest_submissions(src: Sources) -> DataFrame:
    """The highest submission id of each provider and month."""
    return src.submissions.groupBy("RPStartDate", "OrgCodeProvider").agg(F.max("UniqSubmissionID").alias("UniqSubmissionID"))


def pregnancy_register(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per pregnancy ever booked: its first and last provider, latest booking details, birth and babies.

    Only rows of each provider's newest submission for a month count. A pregnancy that changes
    provider stays one row.
    """
    src = Sources(spark, source_dir)
    newest = broadcast_small(_newest_submissions(src).select("UniqSubmissionID"))
    order = ("RPStartDate", "UniqSubmissionID", "MSD101_ID")
    booked = (
        src.bookings.join(newest, "UniqSubmissionID", "left_semi")
        .groupBy(*PREGNANCY)
        .agg(
            F.min(F.struct(*order, "OrgCodeProvider")).alias("first"),
            F.max(F.struct(*order, "OrgCodeProvider", "AntenatalAppDate", "EDDAgreed", "DischargeDateMatService")).alias("last"),
            F.count_distinct("RPStartDate").alias("months"),
        )
    )
    born = (
        src.babies.join(newest, "UniqSubmissionID", "left_semi")
        .groupBy(*PREGNANCY)
        .agg(F.min("PersonBirthDateBaby").alias("birth_date"), F.count_distinct("Person_ID_Baby").alias("babies"))
    )
    return booked.join(born, list(PREGNANCY), "left").select(
        *PREGNANCY,
        F.col("first.OrgCodeProvider").alias("first_provider"),
        F.col("last.OrgCodeProvider").alias("last_provider"),
        "months",
        F.col("last.AntenatalAppDate").alias("booking_date"),
        F.col("last.EDDAgreed").alias("due_date"),
        F.col("last.DischargeDateMatService").alias("discharge_date"),
        "birth_date",
        F.coalesce("babies", F.lit(0)).cast("long").alias("babies"),
    )


def resubmission_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows removed, added and kept in every record table whenever a provider sent a month again.

    Each submission is compared with the one it replaced. Row ids, submission ids and record numbers
    are new in every submission, so they are left out of the comparison.
    """
    src = Sources(spark, source_dir)
    earlier = F.lag("UniqSubmissionID").over(Window.partitionBy("OrgCodeProvider", "RPStartDate").orderBy("UniqSubmissionID"))
    pairs = src.submissions.select(
        F.col("UniqSubmissionID").alias("new_submission"), earlier.alias("old_submission"), "OrgCodeProvider", "RPStartDate"
    ).where("old_submission is not null")
    # A submission may replace one and be replaced itself, so its rows may take part twice.
    sides = broadcast_small(
        pairs.select("new_submission", F.col("old_submission").alias("UniqSubmissionID"), F.lit(1).alias("_old"), F.lit(0).alias("_new"))
        .unionByName(pairs.select("new_submission", F.col("new_submission").alias("UniqSubmissionID"), F.lit(0).alias("_old"), F.lit(1).alias("_new")))
    )
    parts = []
    for name in RECORD_TABLES:
        rows = src.table(name)
        compared = [c for c in rows.columns if c not in (ROW_ID[name], "UniqSubmissionID", "RecordNumber")]
        distinct = rows.join(sides, "UniqSubmissionID").groupBy("new_submission", *compared).agg(
            F.sum("_old").alias("_old"), F.sum("_new").alias("_new")
        )
        parts.append(
            distinct.groupBy("new_submission").agg(
                F.sum("_old").alias("old_rows"), F.sum("_new").alias("new_rows"),
                F.count_if(F.col("_new") == 0).alias("removed"), F.count_if(F.col("_old") == 0).alias("added"),
            ).withColumn("source_table", F.lit(name))
        )
    tables = F.explode(F.array(*map(F.lit, RECORD_TABLES))).alias("source_table")
    compared = pairs.select("*", tables).join(reduce(DataFrame.unionByName, parts), ["new_submission", "source_table"], "left")
    counts = ("old_rows", "new_rows", "removed", "added")
    return compared.fillna(0, list(counts)).select(
        "new_submission", "source_table", "old_submission", "OrgCodeProvider", "RPStartDate", *counts,
        ((F.col("removed") == 0) & (F.col("added") == 0) & (F.col("old_rows") == F.col("new_rows"))).alias("identical"),
    )


def dashboard_lookups(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """The dashboard's lookups: organisations, the systems and regions of trusts, and peer groups over time.

    Each lookup is written as a table of its own; the result is all four read back.
    """
    src, rp = Sources(spark, source_dir), resolve_period(spark, source_dir, rp)
    last_end = F.coalesce("BUSINESS_END_DATE", F.lit("9999-12-31").cast("date"))
    named = pick_latest(src.org_units, ["ORG_CODE"], [F.desc("BUSINESS_START_DATE"), F.asc("NAME"), last_end.desc()])
    hierarchy = orgs.org_hierarchy(src.org_units, src.org_links, rp).where("trust_code is not null")
    no_date = F.lit(None).cast("date")

    def parents(level: str, name: Column) -> DataFrame:
        return hierarchy.where(F.col(f"{level}_code").isNotNull()).select(
            F.col("trust_code").alias("org_code"), F.col(f"{level}_code").alias("related_code"), name.alias("name"),
            no_date.alias("start_date"), no_date.alias("end_date"),
        )

    groups = named.select(F.col("ORG_CODE").alias("related_code"), F.col("NAME").alias("name"))
    lookups = {
        "organisation": named.where(F.col("ORG_TYPE_CODE").isin("TR", "PH")).select(
            F.col("ORG_CODE").alias("org_code"), F.lit(None).cast("string").alias("related_code"), F.col("NAME").alias("name"),
            F.col("BUSINESS_START_DATE").alias("start_date"), F.col("BUSINESS_END_DATE").alias("end_date"),
        ),
        "system": parents("system", F.col("system_name")),
        "region": parents("region", F.replace(F.col("region_name"), F.lit(" COMMISSIONING REGION"), F.lit(""))),
        "peer_group": src.org_links.where(F.col("REL_TYPE_CODE") == orgs.PEER_GROUP).select(
            F.col("REL_FROM_ORG_CODE").alias("org_code"), F.col("REL_TO_ORG_CODE").alias("related_code"),
            F.col("REL_OPEN_DATE").alias("start_date"), F.col("REL_CLOSE_DATE").alias("end_date"),
        ).join(groups, "related_code", "left"),
    }
    folder = stores.new_folder(spark, "dashboard-lookups")
    columns = ["org_code", "related_code", "name", "start_date", "end_date"]
    for name, rows in lookups.items():
        rows.select(*columns).distinct().write.parquet(f"{folder}/{name}")
    return reduce(
        DataFrame.unionByName, [spark.read.parquet(f"{folder}/{name}").select(F.lit(name).alias("lookup"), *columns) for name in lookups]
    )


def birth_outcomes_by_deprivation(spark: SparkSession, source_dir: str, first=None, last=None) -> DataFrame:
    """Births, stillbirths, preterm births and caesareans by the mother's deprivation decile, rounded.

    ``first`` and ``last`` are reporting months; without them all months count. A baby counts once,
    by its latest record. Every decile has a row, and so have mothers without one.
    """
    src = Sources(spark, source_dir)
    babies = src.babies
    if first is not None:
        babies = babies.where(F.col("RPStartDate") >= F.lit(Period.of(first).start))
    if last is not None:
        babies = babies.where(F.col("RPStartDate") <= F.lit(Period.of(last).start))
    babies = pick_latest(babies, ["Person_ID_Baby"], [F.desc("RPStartDate"), F.desc("UniqSubmissionID"), F.desc("MSD401_ID")])
    same = ["UniqSubmissionID", "RecordNumber", "Person_ID_Mother"]
    deciles = [str(k) for k in range(1, 11)]
    mothers = src.mothers.groupBy(*same).agg(F.max_by("Rank_IMD_Decile_2015", "MSD001_ID").alias("_rank"))
    births = babies.where(F.col("PregOutcome").isin("01", "02", "03", "04")).join(mothers, same, "left")
    live = F.col("PregOutcome") == "01"
    counts = {
        "births": F.lit(True),
        "live_births": live,
        "stillbirths": ~live,
        "preterm": live & F.col("GestationLengthBirth").between(154, 258),
        "caesareans": F.col("DeliveryMethodCode").isin("7", "8"),
    }
    missing = "Missing_Unknown"
    counted = births.groupBy(F.when(F.col("_rank").isin(*deciles), F.col("_rank")).otherwise(missing).alias("decile")).agg(
        *(F.count_if(c).alias(n) for n, c in counts.items())
    )
    every = spark.range(1).select(F.explode(F.array(*map(F.lit, [*deciles, missing]))).alias("decile"))
    return every.join(counted, "decile", "left").select(
        "decile", *(round5(F.coalesce(n, F.lit(0))).cast("long").alias(n) for n in counts)
    )


def booking_to_birth_flows(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """Where the women who gave birth in a month had first booked: rounded numbers by booking and birth site."""
    src, rp = Sources(spark, source_dir), resolve_period(spark, source_dir, rp)

    def site(column: str) -> Column:
        code = F.upper(F.trim(column))
        return F.when(code != "", code).otherwise("UNKNOWN")

    births = src.month("babies", rp).where(in_month("PersonBirthDateBaby", rp))
    births = pick_latest(births, PREGNANCY, [F.desc("UniqSubmissionID"), F.desc("MSD401_ID")]).select(*PREGNANCY, "OrgSiteIDActualDelivery")
    booked = src.up_to("bookings", rp).join(births, list(PREGNANCY), "left_semi")
    booked = pick_latest(booked, PREGNANCY, [F.asc("RPStartDate"), F.desc("UniqSubmissionID"), F.desc("MSD101_ID")])
    return (
        births.join(booked.select(*PREGNANCY, "OrgSiteIDBooking"), list(PREGNANCY), "left")
        .groupBy(site("OrgSiteIDBooking").alias("booking_site"), site("OrgSiteIDActualDelivery").alias("birth_site"))
        .agg(F.count_distinct("Person_ID_Mother").alias("women"))
        .withColumn("women", round5("women").cast("long"))
    )


def clinical_code_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every clinical code ever submitted, by table and field: how often, by whom, when and in how many spellings.

    Spellings of one code differ in case or in blanks around it.
    """
    src = Sources(spark, source_dir)
    parts = []
    for name, fields in CODE_FIELDS.items():
        used = F.explode(F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).alias("stored")) for f in fields))).alias("_u")
        parts.append(src.table(name).select(F.lit(name).alias("source_table"), "UniqPregID", "OrgCodeProvider", "RPStartDate", used))
    return (
        reduce(DataFrame.unionByName, parts)
        .select("source_table", "_u.*", F.translate(F.trim("_u.stored"), _LOWER, _UPPER).alias("code"), "UniqPregID", "OrgCodeProvider", "RPStartDate")
        .where("code <> ''")
        .groupBy("source_table", "field", "code")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("UniqPregID").alias("pregnancies"),
            F.count_distinct("OrgCodeProvider").alias("providers"),
            F.min("RPStartDate").alias("first_month"),
            F.max("RPStartDate").alias("last_month"),
            F.count_distinct("stored").alias("spellings"),
        )
    )


def women_booked_series(src: Sources) -> DataFrame:
    """Women in the bookings of each provider's newest submission, for every month."""
    women = src.bookings.groupBy("UniqSubmissionID").agg(F.count_distinct("Person_ID_Mother").alias("women"))
    return _newest_submissions(src).join(women, "UniqSubmissionID", "left").select(
        "RPStartDate", "OrgCodeProvider", F.coalesce("women", F.lit(0)).cast("long").alias("women")
    )


def extend_series(series: DataFrame, path: str, since: Period) -> None:
    """Store the months before ``since`` as they are, then add rounded numbers and store the other months with them."""
    stores.declare_columns(series, path)
    stores.store_months(series.where(F.col("RPStartDate") < F.lit(since.start)), path)
    stores.add_column(series.sparkSession, path, "women_rounded", "long")
    later = series.where(F.col("RPStartDate") >= F.lit(since.start))
    stores.store_months(later.withColumn("women_rounded", round5("women").cast("long")), path)


def monthly_series_extension(spark: SparkSession, source_dir: str, since: str = SERIES_EXTENDED) -> DataFrame:
    """A stored series of women booked, to which rounded numbers are added from the month ``since`` on."""
    path = stores.new_folder(spark, "women-booked")
    extend_series(women_booked_series(Sources(spark, source_dir)), path, Period.of(since))
    return stores.read_series(spark, path).select("RPStartDate", "OrgCodeProvider", "women", "women_rounded")
