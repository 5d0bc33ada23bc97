"""Derived statuses from activity evidence: smoking at booking and at delivery.

Evidence rows are contact or labour activities near an anchor date (the booking
appointment, or labour onset / caesarean). Each is classified, then one row per
anchor is chosen by a fixed priority: same-day smoker, same-day non-smoker, smoker,
non-smoker, anything else; ties go to the highest activity row id.

Activities are first reduced to the rows that carry smoking evidence (a filter the
scan evaluates), then joined to anchors on the pregnancy key; the date window is a
residual condition of that equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalstat.functions import codes
from natalstat.functions.periods import Period, spread_over_months
from natalstat.operators.sizing import by_shuffle
from natalstat.sources.tables import Sources

SMOKER, NON_SMOKER, UNKNOWN = "Smoker", "Non-Smoker / Ex-Smoker", "Unknown"
PREGNANCY = ["Person_ID_Mother", "UniqPregID"]
CONTACT_KEY = ["Person_ID_Mother", "UniqPregID", "CareConID", "UniqSubmissionID"]


def _priority(status: Column, same_day: Column) -> Column:
    return (
        F.when(same_day & (status == SMOKER), 1)
        .when(same_day & (status == NON_SMOKER), 2)
        .when(status == SMOKER, 3)
        .when(status == NON_SMOKER, 4)
        .otherwise(5)
    )


def _classify(smoker: Column, non_smoker: Column, unknown: Column, same_day: Column, near: Column, unknown_same_day: bool) -> Column:
    status = F.when(smoker, F.lit(SMOKER)).when(non_smoker, F.lit(NON_SMOKER))
    on_day = status.when(unknown, F.lit(UNKNOWN)) if unknown_same_day else status
    off_day = status.when(unknown, F.lit(UNKNOWN))
    return F.when(same_day, on_day).when(near, off_day)


def smoking_at_booking(src: Sources, rp: Period, first: Period | None = None) -> DataFrame:
    """Derived smoking status per booking row (``MSD101_ID``) of the month, or of all months from ``first``.

    Evidence: activities at contacts of this or the previous month within 3 days of
    the booking appointment. Smoker: a smoker finding, cigarettes per day > 0 or a CO
    monitor reading >= 4. Non-smoker: a non-smoker finding or observation,
    cigarettes = 0 or CO < 4. Unknown only from a contact off the booking day.
    Bookings without evidence get a null status.
    """
    first = first or rp
    bookings = src.months("bookings", first, rp).select(
        "MSD101_ID", *PREGNANCY, "OrgCodeProvider", "AntenatalAppDate", "RPStartDate", "UniqSubmissionID", "RecordNumber"
    )
    contacts = src.months("contacts", first.shift(-1), rp).select(*CONTACT_KEY, "CContactDate", F.col("RPStartDate").alias("evidence_month"))
    acts = src.months("contact_activities", first.shift(-1), rp).where(
        F.col("FindingCode").isin(*codes.SMOKER_FINDINGS, *codes.NON_SMOKER_FINDINGS, codes.SMOKING_UNKNOWN_FINDING)
        | (F.col("ObsCode") == codes.NON_SMOKER_OBSERVATION)
        | F.col("CigarettesPerDay").isNotNull()
        | F.col("COMonReading").isNotNull()
    ).select(*CONTACT_KEY, "MSD202_ID", "FindingCode", "ObsCode", "CigarettesPerDay", "COMonReading")
    evidence = acts.join(by_shuffle(contacts), CONTACT_KEY).drop("CareConID", "UniqSubmissionID")
    joined = bookings.join(by_shuffle(evidence), PREGNANCY).where(
        (F.abs(F.datediff("CContactDate", "AntenatalAppDate")) <= 3)
        & F.col("evidence_month").between(F.add_months("RPStartDate", -1), F.col("RPStartDate"))
    )
    cigs, co = F.col("CigarettesPerDay").cast("double"), F.col("COMonReading")
    smoker = F.col("FindingCode").isin(*codes.SMOKER_FINDINGS) | (cigs > 0) | (co >= 4)
    non = F.col("FindingCode").isin(*codes.NON_SMOKER_FINDINGS) | (F.col("ObsCode") == codes.NON_SMOKER_OBSERVATION) | (cigs == 0) | (co < 4)
    unknown = F.col("FindingCode") == codes.SMOKING_UNKNOWN_FINDING
    same_day = F.col("CContactDate") == F.col("AntenatalAppDate")
    status = _classify(F.coalesce(smoker, F.lit(False)), F.coalesce(non, F.lit(False)), unknown, same_day, F.lit(True), unknown_same_day=False)
    classified = joined.withColumn("status", status).where(F.col("status").isNotNull())
    w = Window.partitionBy("MSD101_ID").orderBy(_priority(F.col("status"), same_day), F.col("MSD202_ID").desc())
    chosen = classified.withColumn("_n", F.row_number().over(w)).where("_n = 1").select("MSD101_ID", F.col("status").alias("smoking_status"))
    return bookings.join(by_shuffle(chosen), "MSD101_ID", "left")


def _delivery_evidence(rows: DataFrame, date_col: str, id_col: str) -> DataFrame:
    obs_value = F.col("ObsValue").try_cast("double")
    unit_ppm = F.upper(F.regexp_replace(F.col("UCUMUnit"), " ", "")).contains("PPM")
    cig = F.col("ObsCode").isin(*codes.CIGARETTES_PER_DAY)
    co = F.col("ObsCode").isin(*codes.CO_OBSERVATIONS) & unit_ppm
    smoker = F.col("FindingCode").isin(*codes.SMOKER_FINDINGS) | (cig & (obs_value > 0)) | (co & (obs_value >= 4))
    non = (
        F.col("FindingCode").isin(*codes.NON_SMOKER_FINDINGS)
        | (F.col("ObsCode") == codes.NON_SMOKER_OBSERVATION)
        | (cig & (obs_value == 0))
        | (co & (obs_value < 4))
    )
    return rows.select(
        *PREGNANCY,
        "RPStartDate",
        F.col(date_col).alias("evidence_date"),
        F.col(id_col).alias("evidence_id"),
        F.coalesce(smoker, F.lit(False)).alias("_smoker"),
        F.coalesce(non, F.lit(False)).alias("_non"),
        (F.col("FindingCode") == codes.SMOKING_UNKNOWN_FINDING).alias("_unknown"),
    ).where(F.col("_smoker") | F.col("_non") | F.coalesce(F.col("_unknown"), F.lit(False)))


def smoking_at_delivery_by_month(src: Sources, first: Period, last: Period) -> DataFrame:
    """Derived smoking status at delivery per reporting ``month`` and pregnancy with a labour record in its last three months.

    Anchors are labour onset and caesarean dates; evidence is contact activities
    (dated by their contact) and labour activities of the same three months, within
    3 days of either anchor. Unknown is allowed on the day too. Each record counts in
    the three reporting months that look back on it.
    """
    def spread(df: DataFrame) -> DataFrame:
        return spread_over_months(df, (2, 3), first, last)

    start = first.shift(-2)
    labours = spread(src.months("labours", start, last).select(*PREGNANCY, "RPStartDate", "LabourOnsetDate", "CaesareanDate"))
    keys = ["month", *PREGNANCY]
    anchors = labours.select(*keys, "LabourOnsetDate", "CaesareanDate").distinct()
    contacts = src.months("contacts", start, last).select(*CONTACT_KEY, "CContactDate")
    ca = src.months("contact_activities", start, last).join(by_shuffle(contacts), CONTACT_KEY)
    la = src.months("labour_activities", start, last)
    evidence = spread(
        _delivery_evidence(ca, "CContactDate", "MSD202_ID").unionByName(_delivery_evidence(la, "ClinInterDateMother", "MSD302_ID"))
    )
    joined = anchors.join(by_shuffle(evidence), keys)
    d = F.col("evidence_date")
    same_day = (F.col("CaesareanDate") == d) | (F.col("LabourOnsetDate") == d)
    near = (F.abs(F.datediff("CaesareanDate", d)) <= 3) | (F.abs(F.datediff("LabourOnsetDate", d)) <= 3)
    same_day, near = F.coalesce(same_day, F.lit(False)), F.coalesce(near, F.lit(False))
    status = _classify(F.col("_smoker"), F.col("_non"), F.coalesce(F.col("_unknown"), F.lit(False)), same_day, near, unknown_same_day=True)
    classified = joined.withColumn("status", status).where(F.col("status").isNotNull())
    w = Window.partitionBy(*keys).orderBy(_priority(F.col("status"), same_day), F.col("evidence_id").desc())
    chosen = classified.withColumn("_n", F.row_number().over(w)).where("_n = 1").select(*keys, F.col("status").alias("smoking_status"))
    return labours.select(*keys).distinct().join(by_shuffle(chosen), keys, "left")


def smoking_at_delivery(src: Sources, rp: Period) -> DataFrame:
    """Derived smoking status at delivery per pregnancy with a labour record in the last three months."""
    return smoking_at_delivery_by_month(src, rp, rp).drop("month")
