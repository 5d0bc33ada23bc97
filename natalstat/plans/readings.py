"""Observation-based queries: carbon monoxide readings and body mass index.

Contact activities are the largest table. Each query filters it to the observation
codes it needs at the scan, then aggregates to one row per contact or pregnancy
before joining, so no join multiplies activity rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natalstat.functions import observations as obs
from natalstat.functions.periods import Period, resolve_period
from natalstat.operators.cohorts import PREGNANCY
from natalstat.operators.publish import NATIONAL, NATIONAL_CODE, PROVIDER, level_counts, with_rounding
from natalstat.plans.common import in_month, select_measure
from natalstat.sources.tables import Sources

CONTACT_KEY = ["Person_ID_Mother", "UniqPregID", "CareConID", "UniqSubmissionID"]


def co_reading_rows(
    src: Sources, contact_activities: DataFrame | None = None, labour_activities: DataFrame | None = None, contacts: DataFrame | None = None
) -> DataFrame:
    """Dated carbon monoxide readings in ppm from contact and labour activities.

    A reading has the CO observation code, a value that parses as a number >= 0, a
    date, and a unit meaning parts per million. Contact activities are dated by
    their contact. Repeated source rows give repeated readings.
    """
    ca = contact_activities if contact_activities is not None else src.contact_activities
    la = labour_activities if labour_activities is not None else src.labour_activities
    contacts = (contacts if contacts is not None else src.contacts).select(*CONTACT_KEY, "CContactDate")
    from_contacts = (
        ca.where(F.col("ObsCode") == obs.CO_READING)
        .join(contacts, CONTACT_KEY)
        .select(
            F.lit("contact").alias("source"),
            F.col("MSD202_ID").alias("source_row_id"),
            "Person_ID_Mother",
            "UniqPregID",
            F.col("CContactDate").alias("reading_date"),
            obs.number("ObsValue").alias("co_ppm"),
            "UCUMUnit",
        )
    )
    from_labour = la.where(F.col("ObsCode") == obs.CO_READING).select(
        F.lit("labour").alias("source"),
        F.col("MSD302_ID").alias("source_row_id"),
        "Person_ID_Mother",
        "UniqPregID",
        F.col("ClinInterDateMother").alias("reading_date"),
        obs.number("ObsValue").alias("co_ppm"),
        "UCUMUnit",
    )
    readings = from_contacts.unionByName(from_labour)
    return readings.where(
        (F.col("co_ppm") >= 0) & F.col("reading_date").isNotNull() & obs.ppm_unit("UCUMUnit")
    ).drop("UCUMUnit")


def co_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All dated CO readings in ppm, junk values removed."""
    return co_reading_rows(Sources(spark, source_dir))


def co_reading_near_booking_frame(src: Sources, rp: Period, days: int = 7) -> DataFrame:
    """The CO reading within ``days`` of each pregnancy's booking in the month, same day first.

    The anchor is the latest booking row of the month per pregnancy. Without a
    same-day reading the latest reading in the window is chosen; among readings on
    the chosen day the highest value is shown.
    """
    w = Window.partitionBy(*PREGNANCY).orderBy(
        F.col("AntenatalAppDate").desc_nulls_last(), F.col("RecordNumber").desc(), F.col("MSD101_ID").desc()
    )
    anchors = (
        src.month("bookings", rp)
        .withColumn("_n", F.row_number().over(w))
        .where("_n = 1")
        .select(*PREGNANCY, F.col("AntenatalAppDate").alias("anchor_date"))
        .where(F.col("anchor_date").isNotNull())
    )
    readings = co_reading_rows(src).select(*PREGNANCY, "reading_date", "co_ppm")
    near = anchors.join(readings, list(PREGNANCY)).where(
        F.abs(F.datediff("reading_date", "anchor_date")) <= days
    )
    pick = Window.partitionBy(*PREGNANCY).orderBy(
        (F.col("reading_date") == F.col("anchor_date")).desc(), F.col("reading_date").desc(), F.col("co_ppm").desc()
    )
    return (
        near.withColumn("_n", F.row_number().over(pick))
        .where("_n = 1")
        .select(*PREGNANCY, "anchor_date", "reading_date", "co_ppm")
    )


def co_reading_near_booking(spark: SparkSession, source_dir: str, rp=None, days: int = 7) -> DataFrame:
    rp = resolve_period(spark, source_dir, rp)
    return co_reading_near_booking_frame(Sources(spark, source_dir), rp, days)


def _two_levels():
    return [(PROVIDER, F.col("OrgCodeProvider")), (NATIONAL, F.lit(NATIONAL_CODE))]


def sbl_co_at_booking_frame(src: Sources, rp: Period, days_after: int = 3) -> DataFrame:
    """Share of pregnancies booked in the month with a CO reading no later than 3 days after booking.

    The reading check needs only each pregnancy's earliest contact with a CO
    monitor reading (up to the month), so activities are reduced to one date per
    pregnancy before meeting the bookings.
    """
    booked = src.month("bookings", rp).where(in_month("AntenatalAppDate", rp))
    booked_pregs = booked.select(*PREGNANCY).distinct()
    with_co = (
        src.up_to("contact_activities", rp).where(F.col("COMonReading").isNotNull()).select(*CONTACT_KEY)
        .join(booked_pregs, list(PREGNANCY), "left_semi").distinct()
    )
    first_co = (
        src.up_to("contacts", rp)
        .select(*CONTACT_KEY, "CContactDate")
        .join(with_co, CONTACT_KEY, "left_semi")
        .groupBy(*PREGNANCY)
        .agg(F.min("CContactDate").alias("_first_co"))
    )
    cohort = booked.join(first_co, list(PREGNANCY), "left")
    flag = F.col("_first_co") <= F.date_add(F.col("AntenatalAppDate"), days_after)
    counted = level_counts(cohort, list(PREGNANCY), _two_levels(), {"CO_Booking": flag})
    return select_measure(with_rounding(counted))


def sbl_co_at_booking(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    rp = resolve_period(spark, source_dir, rp)
    return sbl_co_at_booking_frame(Sources(spark, source_dir), rp)


def sbl_co_at_36_weeks_frame(src: Sources, rp: Period) -> DataFrame:
    """Share of pregnancies with a contact at 245-258 days in the month at which CO was recorded."""
    contacts = src.month("contacts", rp).where(
        in_month("CContactDate", rp) & F.col("GestAgeCContactDate").between(245, 258)
    )
    with_co = (
        src.month("contact_activities", rp)
        .where(F.col("COMonReading").isNotNull())
        .select(*CONTACT_KEY)
        .distinct()
        .withColumn("_co", F.lit(True))
    )
    cohort = contacts.join(with_co, CONTACT_KEY, "left")
    counted = level_counts(cohort, list(PREGNANCY), _two_levels(), {"CO_36_Weeks": F.col("_co")})
    return select_measure(with_rounding(counted))


def sbl_co_at_36_weeks(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    rp = resolve_period(spark, source_dir, rp)
    return sbl_co_at_36_weeks_frame(Sources(spark, source_dir), rp)


def bmi_rows(activities: DataFrame, finding: Column | None = None) -> DataFrame:
    """Body mass index per contact from a recorded value or weight and height at that contact.

    Of several values of a kind the one with the highest row id counts. Recorded and calculated
    within 2 of each other keep the recorded value; further apart gives null. A calculated value
    alone must be at most 100. With ``finding``, the highest value of that column among the
    contact's activities is added under this name, and contacts that have only it are kept.
    All of it comes from one pass over the activities.
    """
    kinds = {obs.BMI: obs.number("ObsValue"), obs.BODY_WEIGHT: obs.weight_kg("ObsValue", "UCUMUnit"), obs.BODY_HEIGHT: obs.height_m("ObsValue", "UCUMUnit")}
    value = F.lit(None).cast("double")
    for code, parsed in kinds.items():
        value = F.when(F.col("ObsCode") == code, parsed).otherwise(value)
    wanted = F.col("ObsCode").isin(*kinds)
    rows = activities.where(wanted if finding is None else wanted | finding.isNotNull()).select(
        *CONTACT_KEY, "MSD202_ID", "ObsCode", value.alias("_v"), *([] if finding is None else [finding.alias("finding")])
    )
    w = Window.partitionBy(*CONTACT_KEY, "ObsCode").orderBy(F.col("_v").isNull(), F.col("MSD202_ID").desc(), F.col("_v").desc())
    values = [F.max(F.when((F.col("_n") == 1) & (F.col("ObsCode") == code), F.col("_v"))).alias(name)
              for code, name in zip(kinds, ("recorded", "_w", "_h"), strict=True)]
    found = [] if finding is None else [F.max("finding").alias("finding")]
    per_contact = rows.withColumn("_n", F.row_number().over(w)).groupBy(*CONTACT_KEY).agg(*values, *found)
    # Weight and height belong together only at a contact that is fully identified.
    identified = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in CONTACT_KEY])
    calculated = F.when(identified & (F.col("_h") != 0), obs.round_half_up(F.col("_w") / (F.col("_h") * F.col("_h")), 1))
    bmi = (
        F.when(
            F.col("recorded").isNotNull() & F.col("calculated").isNotNull(),
            F.when(F.abs(F.col("recorded") - F.col("calculated")) <= 2, F.col("recorded")),
        )
        .when(F.col("recorded").isNotNull(), F.col("recorded"))
        .when(F.col("calculated") <= 100, F.col("calculated"))
    )
    shown = ["recorded", "calculated", *(["finding"] if found else [])]
    return per_contact.withColumn("calculated", calculated).where(reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in shown])).select(
        *CONTACT_KEY, *shown, bmi.alias("bmi")
    )


def bmi_at_contact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Body mass index per contact over all contact activities."""
    return bmi_rows(Sources(spark, source_dir).contact_activities)
