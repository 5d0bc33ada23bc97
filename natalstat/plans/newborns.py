"""Measures from observations on newborn babies and from coded scores: weights, Apgar, centiles, planning score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalstat.functions.periods import Period, resolve_period
from natalstat.operators import babies as baby_ops
from natalstat.operators.versions import pick_latest
from natalstat.plans.births import month_births
from natalstat.plans.common import in_month
from natalstat.plans.measures import publish_flags
from natalstat.sources.tables import Sources

# The assessment tool of the pregnancy-planning score.
PLANNING_TOOL = "145041000000108"
# Validation codes in a rule text: a field's code and a digit, a group's code and a digit, or a default rule.
VALIDATION_CODE = r"\b(M\d{7}|MSD\d{4}|MSDDEF\d)\b"


def birthweight_grams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Birth weight in whole grams of every baby record that has a usable one."""
    src = Sources(spark, source_dir)
    return baby_ops.birthweight(src.baby_activities, src.babies)


def apgar_five_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-minute Apgar score of every baby and submission that has one."""
    src = Sources(spark, source_dir)
    return baby_ops.apgar_five_minutes(src.baby_activities, src.babies)


def _small_babies(src: Sources, rp: Period, births: DataFrame, centile: int, thresholds: str) -> DataFrame:
    """Ids of the babies among the month's ``births`` whose weight is below the centile."""
    # Births of the month have no observation before it, so both dates reach the scan.
    seen = src.up_to("baby_activities", rp).where(in_month("ClinInterDateBaby", rp))
    return baby_ops.below_centile(seen, births, src.reference_lists.where(F.col("ListName") == thresholds), centile)


def third_centile_births(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """Of the babies born below the third weight centile, the share that reached more than 265 days."""
    src, rp = Sources(spark, source_dir), resolve_period(spark, source_dir, rp)
    births = src.month("babies", rp).where(in_month("PersonBirthDateBaby", rp))
    births = pick_latest(births, ["Person_ID_Baby"], [F.desc("RecordNumber"), F.desc("MSD401_ID")])
    small = births.join(_small_babies(src, rp, births, 3, "third_centile_grams"), "Person_ID_Baby", "left_semi")
    return publish_flags(src, rp, small, {"Below_Third_Centile_Over_265_Days": F.col("GestationLengthBirth") > 265}, ["Person_ID_Baby"])


def tenth_centile_births(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """Of the live singletons born after more than 279 days, the share below their sex's tenth weight centile."""
    src, rp = Sources(spark, source_dir), resolve_period(spark, source_dir, rp)
    births = month_births(src, rp).where(
        (F.col("PregOutcome") == "01") & (F.col("GestationLengthBirth") > 279) & (F.col("BirthsPerLabandDel") == 1)
    )
    births = pick_latest(births, ["Person_ID_Baby"], [F.desc("RecordNumber"), F.desc("MSD401_ID")])
    small = _small_babies(src, rp, births, 10, "tenth_centile_grams").withColumn("_small", F.lit(True))
    flagged = births.join(small, "Person_ID_Baby", "left")
    return publish_flags(src, rp, flagged, {"Below_Tenth_Centile": F.coalesce("_small", F.lit(False))}, ["Person_ID_Baby"])


def planning_score_recorded(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """Share of the month's booked pregnancies with a planning score of 0 to 12 recorded so far.

    A score taken at a contact counts only if the care activity that it names was submitted.
    """
    src, rp = Sources(spark, source_dir), resolve_period(spark, source_dir, rp)
    unit = ["Person_ID_Mother", "UniqPregID"]
    booked = pick_latest(
        src.month("bookings", rp).where(in_month("AntenatalAppDate", rp)),
        unit, [F.asc("AntenatalAppDate"), F.desc("RecordNumber"), F.desc("MSD101_ID")],
    ).select(*unit, "OrgCodeProvider")
    scores = (
        src.up_to("mother_records", rp)
        .where((F.col("SourceTable") == "MSD104") & (F.col("ToolTypeSNOMED") == PLANNING_TOOL))
        .where(F.col("Score").try_cast("double").between(0, 12))
        .join(booked, unit, "left_semi")
        .select(*unit, "RecordNumber", "CareActIDMother")
    )
    at_contact = [*unit, "RecordNumber", "CareActIDMother"]
    activities = src.up_to("contact_activities", rp).select(*at_contact).join(booked, unit, "left_semi")
    scored = (
        scores.where("CareActIDMother is null")
        .unionByName(scores.join(activities, at_contact, "left_semi").select(*scores.columns))
        .select(*unit).distinct().withColumn("_scored", F.lit(True))
    )
    flagged = booked.join(scored, unit, "left")
    return publish_flags(src, rp, flagged, {"Planning_Score_Recorded": F.coalesce("_scored", F.lit(False))}, unit)


def dictionary_validation_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The validation codes in each dictionary entry's rule text, and how often each was raised.

    An entry without a code gives no row. ``messages`` counts the validation log's messages with
    the code that name the entry's field, or for a group, its table.
    """
    src = Sources(spark, source_dir)
    codes = src.reference_lists.where(F.col("ListName") == "data_dictionary").select(
        F.col("Code").alias("UID"), F.col("Item").alias("TableName"), F.col("Name").alias("Field"),
        F.explode(F.array_distinct(F.regexp_extract_all("Text", F.lit(VALIDATION_CODE)))).alias("ValidationCode"),
    )
    raised = src.validation_log.groupBy(
        "TableName", F.col("Code").alias("ValidationCode"), F.substring("Message", 11, 7).alias("_uid")
    ).agg(F.count("*").alias("_n"))
    field = F.col("Field").isNull() | (F.col("_uid") == F.col("UID"))
    return (
        codes.join(raised, ["TableName", "ValidationCode"], "left")
        .groupBy("UID", "TableName", "Field", "ValidationCode")
        .agg(F.coalesce(F.sum(F.when(field, F.col("_n"))), F.lit(0)).alias("messages"))
    )
