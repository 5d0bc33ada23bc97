"""Birth and pregnancy measures published through one template.

:func:`publish_measure` takes a denominator cohort and a numerator cohort (rows with
``OrgCodeProvider`` and the unit's id columns), maps providers to the end of their
merger chains, counts distinct units again at five levels (provider, local maternity
system, region, peer group, national), zero-fills every provider that submitted in
the month, and adds disclosure-rounded counts and rates. The numerator is attached
to the denominator as a flag by a join on the unit key, so a unit counts in the
numerator only if it is in the denominator.

Measures here are cohorts over the record tables; code lists are stated beside
each measure. All evidence tables are reduced to distinct unit keys before they
meet a cohort.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natalstat.functions import codes
from natalstat.functions import observations as obs
from natalstat.functions.periods import Period, resolve_period
from natalstat.functions.rounding import rate, round5
from natalstat.operators import organisations as orgs
from natalstat.operators import timeline
from natalstat.operators.cohorts import PREGNANCY, latest_booking, milestone_cohort, milestone_cohorts
from natalstat.operators.publish import NATIONAL, NATIONAL_CODE, PEER_LEVEL, PROVIDER, REGION_LEVEL, SYSTEM_LEVEL, level_counts, with_rounding
from natalstat.operators.rollups import add_up, parents
from natalstat.operators.sizing import broadcast_small
from natalstat.plans.common import code_int, in_month
from natalstat.plans.readings import bmi_rows, co_reading_rows
from natalstat.plans.risk import risk_factors
from natalstat.session import checkpoint_dir
from natalstat.sources.tables import Sources

UNIT_PREGNANCY = ["Person_ID_Mother", "UniqPregID"]
UNIT_MOTHER = ["Person_ID_Mother"]
UNIT_BABY = ["Person_ID_Baby"]

# Findings of a small-for-gestational-age fetus.
SMALL_FETUS_CODES = ("267258002", "722525006", "722835006", "206164002", "249051004", "22033007", "276606009", "276607000")
# Findings of reduced fetal movement, and the cardiotocography finding.
REDUCED_MOVEMENT_CODES = ("276369006", "289432001", "249038009", "276372004", "163540009", "363093002", "276370007")
CARDIOTOCOGRAPHY = "245761000000108"
# Findings of an adult safeguarding concern and an unborn-child safeguarding concern.
ADULT_SAFEGUARDING = ("766561000000109",)
UNBORN_SAFEGUARDING = ("878111000000109",)
# Family nurse partnership programme codes (finding or observation).
FAMILY_NURSE_CODES = ("836171000000102", "9Nh3.", "XaZIy")
# BMI bands (kg/m2), lowest first, and the cut points between them.
BMI_BAND_LABELS = ("Less than 16.5", "16.5 to 19.9", "20 to 24.9", "25 to 29.9", "30 to 39.9", "40 or more")
BMI_CUTS = (16.5, 20.0, 25.0, 30.0, 40.0)


def _five_levels() -> list[tuple[str, Column]]:
    return [
        (PROVIDER, F.col("_provider")),
        (SYSTEM_LEVEL, F.col("system_code")),
        (REGION_LEVEL, F.col("region_code")),
        (PEER_LEVEL, F.col("peer_group")),
        (NATIONAL, F.lit(NATIONAL_CODE)),
    ]


def _closure_map(src: Sources, rp: Period) -> DataFrame:
    """Successor closure of the month, resolved once per source handle.

    The closure iterates (and checkpoints) over the organisation links, so measures
    published together from one ``Sources`` share one resolved map.
    """
    return src.once("closure", rp, lambda: orgs.successor_closure(src.spark, src.org_links, rp))


def _geography(src: Sources, rp: Period) -> DataFrame:
    return src.once("trusts", rp, lambda: orgs.trust_geography(src.org_units, src.org_links, rp).select(
        F.col("trust_code").alias("_provider"), "system_code", "region_code",
        F.coalesce("peer_group_code", "peer_group_name").alias("peer_group"),
    ))


def publish_measure(
    src: Sources,
    rp: Period,
    indicator: str,
    denominator: DataFrame,
    numerator: DataFrame,
    unit: Sequence[str],
    zero_fill_parents: bool = True,
    levels: list[tuple[str, Column]] | None = None,
    scale: int = 100,
    decimals: int = 1,
) -> DataFrame:
    """Count one measure at five levels after successor closure, zero-filled and rounded.

    A unit is in the numerator when the numerator frame holds it under the same provider.
    """
    unit = list(unit)
    flags = numerator.select(*unit, "OrgCodeProvider").distinct().withColumn("_num", F.lit(True))
    cohort = denominator.select(*unit, "OrgCodeProvider").distinct().join(flags, [*unit, "OrgCodeProvider"], "left")
    return publish_flags(
        src, rp, cohort, {indicator: F.coalesce(F.col("_num"), F.lit(False))}, unit,
        zero_fill_parents=zero_fill_parents, levels=levels, scale=scale, decimals=decimals,
    )


def publish_flags(
    src: Sources,
    rp: Period,
    cohort: DataFrame,
    flags: Mapping[str, Column],
    unit: Sequence[str],
    zero_fill_parents: bool = True,
    levels: list[tuple[str, Column]] | None = None,
    scale: int = 100,
    decimals: int = 1,
    remap: bool = True,
) -> DataFrame:
    """Count several indicators over one cohort in one aggregation, as :func:`publish_measure` does for one.

    ``cohort`` has ``OrgCodeProvider``, the unit columns and the columns the flags read;
    every unit is in each denominator, and in an indicator's numerator when its flag
    holds on any of the unit's rows. Submitting providers (and, with
    ``zero_fill_parents``, their parent organisations) get zero rows for every indicator.
    ``remap=False`` counts providers under their own codes, without successor closure.
    """
    unit = list(unit)
    closure = broadcast_small(_closure_map(src, rp))
    if not remap:
        closure = closure.where(F.lit(False))
    mapped = cohort.join(closure, cohort.OrgCodeProvider == closure.predecessor, "left").withColumn(
        "_provider", F.coalesce("final_successor", "OrgCodeProvider")
    ).drop("predecessor", "final_successor")
    geo = broadcast_small(_geography(src, rp))
    mapped = mapped.join(geo, "_provider", "left")
    lv = levels or _five_levels()
    counted = level_counts(mapped, unit, lv, dict(flags))
    submitters = src.month("submissions", rp).select("OrgCodeProvider").distinct()
    submitters = submitters.join(closure, submitters.OrgCodeProvider == closure.predecessor, "left").select(
        F.coalesce("final_successor", "OrgCodeProvider").alias("_provider")
    ).distinct().join(geo, "_provider", "left")
    keep = lv if zero_fill_parents else [lv[0]]
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("Org_Level"), c.cast("string").alias("Org_Code")) for n, c in keep]))
    names = F.explode(F.array(*[F.lit(n) for n in flags])).alias("Indicator")
    expected = submitters.select(stacked.alias("_l")).select("_l.*").where(F.col("Org_Code").isNotNull()).distinct().select(
        "Org_Level", "Org_Code", names
    )
    out = expected.join(counted.where(F.col("Org_Code").isNotNull()), ["Org_Level", "Org_Code", "Indicator"], "full").select(
        "Org_Level", "Org_Code", "Indicator",
        F.coalesce("numerator", F.lit(0)).cast("long").alias("numerator"),
        F.coalesce("denominator", F.lit(0)).cast("long").alias("denominator"),
    )
    out = out.withColumn("numerator_rounded", round5("numerator")).withColumn("denominator_rounded", round5("denominator"))
    return out.select(
        F.lit(rp.start).alias("RPStartDate"), F.lit(rp.end).alias("RPEndDate"), "Org_Level", "Org_Code", "Indicator",
        "numerator", "denominator", rate("numerator", "denominator", scale, decimals).alias("rate_unrounded"),
        "numerator_rounded", "denominator_rounded", rate("numerator_rounded", "denominator_rounded", scale, decimals).alias("rate"),
    )


def publish_breakdown(
    src: Sources,
    rp: Period,
    indicator: str,
    cohort: DataFrame,
    breakdown: Column,
    unit: Sequence[str],
    categories: Sequence[str] | None = None,
    extra_levels: Sequence[tuple[str, Column]] = (),
) -> DataFrame:
    """Count mode of the template: distinct units per category of a breakdown at each level.

    ``cohort`` has ``OrgCodeProvider``, the unit columns and whatever ``breakdown`` and
    ``extra_levels`` read (for example the mother's local authority or the booking
    site). Providers go through successor closure and are counted at the five template
    levels plus the extra ones. With ``categories`` (a fixed code list), every
    submitting provider and its parents get a zero row for each category they lack;
    extra levels are not zero-filled, since submitters do not name them. A unit with
    rows in two categories counts in both. Counting is two-stage (unit, then
    organisation and category), so a large provider spreads over all tasks.
    """
    unit = list(unit)
    closure = broadcast_small(_closure_map(src, rp))
    geo = broadcast_small(_geography(src, rp))
    mapped = cohort.join(closure, cohort.OrgCodeProvider == closure.predecessor, "left").withColumn(
        "_provider", F.coalesce("final_successor", "OrgCodeProvider")
    ).drop("predecessor", "final_successor").join(geo, "_provider", "left")
    levels = [*_five_levels(), *extra_levels]
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("Org_Level"), c.cast("string").alias("Org_Code")) for n, c in levels]))
    rows = mapped.select(*unit, F.coalesce(breakdown.cast("string"), F.lit("Unknown")).alias("Category"), stacked.alias("_l")).select(
        "_l.*", "Category", *unit
    ).where(F.col("Org_Code").isNotNull())
    counted = rows.distinct().groupBy("Org_Level", "Org_Code", "Category").agg(F.count(F.lit(1)).alias("units"))
    if categories:
        submitters = src.month("submissions", rp).select("OrgCodeProvider").distinct()
        submitters = submitters.join(closure, submitters.OrgCodeProvider == closure.predecessor, "left").select(
            F.coalesce("final_successor", "OrgCodeProvider").alias("_provider")
        ).distinct().join(geo, "_provider", "left")
        template = F.explode(F.array(*[F.struct(F.lit(n).alias("Org_Level"), c.cast("string").alias("Org_Code")) for n, c in _five_levels()]))
        expected = submitters.select(template.alias("_l")).select("_l.*").where(F.col("Org_Code").isNotNull()).distinct().select(
            "Org_Level", "Org_Code", F.explode(F.array(*[F.lit(c) for c in categories])).alias("Category")
        )
        counted = expected.join(counted, ["Org_Level", "Org_Code", "Category"], "full")
    out = counted.select("Org_Level", "Org_Code", "Category", F.coalesce("units", F.lit(0)).cast("long").alias("units"))
    return out.select(
        F.lit(rp.start).alias("RPStartDate"), F.lit(rp.end).alias("RPEndDate"), "Org_Level", "Org_Code",
        F.lit(indicator).alias("Indicator"), "Category", "units", round5("units").alias("units_rounded"),
    )


def month_babies(src: Sources, rp: Period) -> DataFrame:
    """Babies of the month's records born in the month, with their labour's plurality and onset."""
    babies = src.month("babies", rp).where(in_month("PersonBirthDateBaby", rp))
    labours = src.month("labours", rp).select(
        "LabourDeliveryID", "UniqSubmissionID", "BirthsPerLabandDel", "LabourOnsetMethod", "SettingIntraCare"
    )
    return babies.join(labours, ["LabourDeliveryID", "UniqSubmissionID"], "left")


def latest_record_per(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of each key from its newest submission (highest submission id, then row id)."""
    w = Window.partitionBy(*keys).orderBy(F.col("UniqSubmissionID").desc(), F.col("RecordNumber").desc())
    return df.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


def spontaneous_cephalic_frame(src: Sources, rp: Period) -> DataFrame:
    """Method 0, 1 or 5 among cephalic term singleton pregnancies of method 0-8 (latest record)."""
    babies = latest_record_per(month_babies(src, rp), UNIT_PREGNANCY)
    method = code_int("DeliveryMethodCode")
    den = babies.where(
        (F.col("FetusPresentation") == "01") & F.col("GestationLengthBirth").between(259, 315)
        & (F.col("BirthsPerLabandDel") == 1) & method.between(0, 8)
    )
    num = den.where(method.isin(0, 1, 5))
    return publish_measure(src, rp, "Spontaneous_Cephalic_Birth", den, num, UNIT_PREGNANCY, zero_fill_parents=False)


# Delivery method groups of the cephalic term singleton cohort (method codes 0-8).
CEPHALIC_METHOD_GROUPS = ("Spontaneous", "Instrumental", "Caesarean", "Other")


def spontaneous_cephalic_breakdown_frame(src: Sources, rp: Period) -> DataFrame:
    """The cephalic term singleton cohort counted by delivery method group, with local authority and delivery site levels.

    Spontaneous is method 0, 1 or 5, instrumental 2-4, caesarean 7-8, other 6. The
    mother's local authority comes from her demographic row in the same submission
    (latest record number); the site is the baby's recorded delivery site.
    """
    babies = latest_record_per(month_babies(src, rp), UNIT_PREGNANCY)
    method = code_int("DeliveryMethodCode")
    den = babies.where(
        (F.col("FetusPresentation") == "01") & F.col("GestationLengthBirth").between(259, 315)
        & (F.col("BirthsPerLabandDel") == 1) & method.between(0, 8)
    )
    w = Window.partitionBy("UniqSubmissionID", "Person_ID_Mother").orderBy(F.col("RecordNumber").desc(), F.col("MSD001_ID").desc())
    area = src.month("mothers", rp).select("UniqSubmissionID", "Person_ID_Mother", "RecordNumber", "MSD001_ID", "LAD_UAMother").withColumn(
        "_n", F.row_number().over(w)
    ).where("_n = 1").select("UniqSubmissionID", "Person_ID_Mother", F.upper(F.trim("LAD_UAMother")).alias("local_authority"))
    cohort = den.join(area, ["UniqSubmissionID", "Person_ID_Mother"], "left")
    group = (
        F.when(method.isin(0, 1, 5), "Spontaneous").when(method.between(2, 4), "Instrumental")
        .when(method.isin(7, 8), "Caesarean").otherwise("Other")
    )
    return publish_breakdown(
        src, rp, "Cephalic_Birth_Method", cohort, group, UNIT_PREGNANCY, categories=CEPHALIC_METHOD_GROUPS,
        extra_levels=[
            ("Local Authority", F.coalesce(F.col("local_authority"), F.lit("Unknown"))),
            ("Delivery Site", F.coalesce(F.upper(F.trim("OrgSiteIDActualDelivery")), F.lit("Unknown"))),
        ],
    )


# Birth setting indicators: name and setting codes (place of birth).
BIRTH_SETTING_GROUPS = {
    "Recorded": ["01", "02", "03", "04", "05", "06", "07", "08", "09", "10", "11", "12", "98"],
    "Home": ["04", "05"],
    "Freestanding_Midwifery_Unit": ["03"],
    "Alongside_Midwifery_Unit": ["02"],
    "Obstetric_Unit": ["01"],
    "Other": ["06", "07", "08", "09", "10", "11", "12", "98"],
    "Midwife_Led": ["02", "03", "04", "05"],
}


def birth_settings_frame(src: Sources, rp: Period, gate: float = 0.8) -> DataFrame:
    """Shares of births by setting among mothers of live term singletons, gated on recorded share.

    A provider whose raw recorded share is at most ``gate`` shows its counts with
    rate 'Low DQ' (except the recorded share itself) and leaves the roll-ups.
    """
    births = month_babies(src, rp).where(
        (F.col("PregOutcome") == "01") & F.col("GestationLengthBirth").between(259, 315) & (F.col("BirthsPerLabandDel") == 1)
    )
    births = latest_record_per(births, UNIT_MOTHER)
    setting = F.trim("SettingPlaceBirth")
    flags = {name: setting.isin(codes) for name, codes in BIRTH_SETTING_GROUPS.items()}
    flags["Unknown"] = setting.isNull() | ~setting.isin(BIRTH_SETTING_GROUPS["Recorded"])
    per_provider = level_counts(births, UNIT_MOTHER, [(PROVIDER, F.col("OrgCodeProvider"))], flags)
    recorded = per_provider.where(F.col("Indicator") == "Recorded").select(
        "Org_Code", ((F.col("numerator") / F.col("denominator")) > gate).alias("_pass")
    )
    prov = per_provider.join(recorded, "Org_Code", "left")
    rolled = add_up(prov.where("_pass"), parents(src, rp), ["Indicator"], ["numerator", "denominator"]).withColumn("_pass", F.lit(True))
    rows = prov.select("Org_Level", "Org_Code", "Indicator", "numerator", "denominator", F.coalesce("_pass", F.lit(False)).alias("_pass")).unionByName(
        rolled.select("Org_Level", "Org_Code", "Indicator", "numerator", "denominator", "_pass")
    )
    rows = rows.withColumn("numerator_rounded", round5("numerator")).withColumn("denominator_rounded", round5("denominator"))
    shown = F.when(~F.col("_pass") & (F.col("Indicator") != "Recorded"), F.lit("Low DQ")).otherwise(
        F.format_string("%.1f", rate("numerator_rounded", "denominator_rounded", 100, 1))
    )
    return rows.select(
        F.lit(rp.start).alias("RPStartDate"), "Org_Level", "Org_Code", "Indicator", "numerator", "denominator",
        "numerator_rounded", "denominator_rounded", rate("numerator_rounded", "denominator_rounded", 100, 1).alias("rate"),
        shown.alias("rate_text"),
    )


# Labour care settings where a transfer to an obstetric unit starts, by indicator.
TRANSFER_ORIGINS = {
    "Home_to_Obstetric": ["04", "05"],
    "Freestanding_to_Obstetric": ["03"],
    "Alongside_to_Obstetric": ["02"],
    "Midwife_Led_to_Obstetric": ["02", "03", "04", "05"],
}


def birth_transfers_frame(src: Sources, rp: Period) -> DataFrame:
    """Singleton births in obstetric units (setting 01) among labours that began in each setting.

    Latest record per mother; counted again at each level, so providers without a
    geography count only at provider and national level.
    """
    births = latest_record_per(month_babies(src, rp).where(F.col("BirthsPerLabandDel") == 1), UNIT_MOTHER)
    geo = _geography(src, rp).withColumnRenamed("_provider", "OrgCodeProvider")
    births = births.join(broadcast_small(geo), "OrgCodeProvider", "left")
    levels = [(PROVIDER, F.col("OrgCodeProvider"))] + _five_levels()[1:]
    parts = []
    for name, origins in TRANSFER_ORIGINS.items():
        cohort = births.where(F.trim("SettingIntraCare").isin(origins))
        flags = {name: F.trim("SettingPlaceBirth") == "01"}
        parts.append(level_counts(cohort, UNIT_MOTHER, levels, flags))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("numerator_rounded", round5("numerator")).withColumn("denominator_rounded", round5("denominator")).withColumn(
        "rate", rate("numerator_rounded", "denominator_rounded", 100, 1)
    )


def small_fetus_frame(src: Sources, rp: Period) -> DataFrame:
    """Pregnancies with a birth in the month that had a small-for-gestation finding recorded to date."""
    births = src.month("babies", rp).where(in_month("PersonBirthDateBaby", rp))
    den = births.select("OrgCodeProvider", *UNIT_PREGNANCY, "RecordNumber")
    findings = (
        src.up_to("contact_activities", rp).where(F.col("FindingCode").isin(*SMALL_FETUS_CODES)).select("UniqPregID").distinct()
        .unionByName(src.up_to("labour_activities", rp).where(F.col("FindingCode").isin(*SMALL_FETUS_CODES)).select("UniqPregID").distinct())
        .distinct()
    )
    num = den.join(findings, "UniqPregID", "left_semi")
    return publish_measure(src, rp, "Small_Fetus_Detected", den, num, UNIT_PREGNANCY)


def reduced_movement_frame(src: Sources, rp: Period) -> DataFrame:
    """Mothers with a reduced fetal movement finding in the month who had cardiotocography that month."""
    acts = src.month("contact_activities", rp)
    den = acts.where(F.col("FindingCode").isin(*REDUCED_MOVEMENT_CODES)).select("OrgCodeProvider", *UNIT_PREGNANCY).distinct()
    ctg = acts.where(F.col("FindingCode") == CARDIOTOCOGRAPHY).select(*UNIT_PREGNANCY).distinct()
    num = den.join(ctg, UNIT_PREGNANCY, "left_semi")
    return publish_measure(src, rp, "Reduced_Movement_CTG", den, num, UNIT_MOTHER)


def safeguarding_frame(src: Sources, rp: Period) -> DataFrame:
    """Adult, unborn-child, either and both safeguarding concerns among mothers giving birth (a fraction).

    Evidence is a finding on a contact or labour activity of the pregnancy, undated or
    dated on or before the birth.
    """
    births = src.month("babies", rp).where(in_month("PersonBirthDateBaby", rp)).select(
        "OrgCodeProvider", *UNIT_PREGNANCY, "PersonBirthDateBaby"
    )
    contact_dates = src.up_to("contacts", rp).select("UniqSubmissionID", "UniqPregID", "CareConID", F.col("CContactDate").alias("_date"))
    ca = src.up_to("contact_activities", rp).where(F.col("FindingCode").isin(*ADULT_SAFEGUARDING, *UNBORN_SAFEGUARDING)).join(
        contact_dates, ["UniqSubmissionID", "UniqPregID", "CareConID"], "left"
    ).select("UniqPregID", "FindingCode", "_date")
    la = src.up_to("labour_activities", rp).where(F.col("FindingCode").isin(*ADULT_SAFEGUARDING, *UNBORN_SAFEGUARDING)).select(
        "UniqPregID", "FindingCode", F.col("ClinInterDateMother").alias("_date")
    )
    evidence = births.join(ca.unionByName(la), "UniqPregID").where(
        F.col("_date").isNull() | (F.col("_date") <= F.col("PersonBirthDateBaby"))
    ).groupBy("UniqPregID").agg(
        F.max(F.col("FindingCode").isin(*ADULT_SAFEGUARDING)).alias("_adult"),
        F.max(F.col("FindingCode").isin(*UNBORN_SAFEGUARDING)).alias("_unborn"),
    )
    flagged = births.join(evidence, "UniqPregID", "left")
    a, u = F.coalesce("_adult", F.lit(False)), F.coalesce("_unborn", F.lit(False))
    flags = {"Safeguarding_Adult": a, "Safeguarding_Unborn_Child": u, "Safeguarding_Either": a | u, "Safeguarding_Both": a & u}
    return publish_flags(src, rp, flagged, flags, UNIT_MOTHER, scale=1, decimals=1)


def family_nurse_frame(src: Sources, rp: Period) -> DataFrame:
    """Day-259 cohort pregnancies with a family nurse programme code in the month on the same record."""
    cohort = milestone_cohort(src, rp, 259)
    den = cohort.select("OrgCodeProvider", *UNIT_PREGNANCY, "RecordNumber", "UniqSubmissionID")
    codes = F.col("FindingCode").isin(*FAMILY_NURSE_CODES) | F.col("ObsCode").isin(*FAMILY_NURSE_CODES)
    evidence = src.month("contact_activities", rp).where(codes).select(*UNIT_PREGNANCY, "RecordNumber").distinct()
    num = den.join(evidence, [*UNIT_PREGNANCY, "RecordNumber"], "left_semi")
    return publish_measure(src, rp, "Family_Nurse_Support", den, num, UNIT_PREGNANCY)


def smokefree_frame(src: Sources, rp: Period, days: int = 7) -> DataFrame:
    """Last month's day-252 cohort with CO readings below 4 near booking and day 252 and no smoking evidence.

    The chosen reading in each window is the one on the anchor day, else the latest. Smoking evidence is
    a smoker finding or a number of cigarettes within the same days of either anchor.
    Pregnancies first booked after day 252 leave the denominator.
    """
    cohort = milestone_cohort(src, rp, 252, lag=1)
    first_booking = src.up_to("bookings", rp).join(cohort.select(*PREGNANCY), list(PREGNANCY), "left_semi").groupBy(*PREGNANCY).agg(
        F.min("AntenatalAppDate").alias("_first")
    )
    den = src.once("smokefree_cohort", rp, lambda: cohort.join(first_booking, list(PREGNANCY), "left").where(
        F.col("_first").isNull() | (F.col("_first") <= F.col("milestone_date"))
    ).select("OrgCodeProvider", *PREGNANCY, "AntenatalAppDate", "milestone_date"))
    keys = den.select(*PREGNANCY).distinct()
    smokes = F.col("FindingCode").isin(*codes.SMOKER_FINDINGS, *codes.FURTHER_SMOKER_FINDINGS) | (
        F.col("ObsCode").isin(*codes.CIGARETTES_SMOKED) & (obs.number("ObsValue") > 0)
    )
    smokes_at_contact = smokes | (F.col("CigarettesPerDay") > 0)
    contact = ["UniqSubmissionID", *PREGNANCY, "CareConID"]
    evidence = [*contact, "MSD202_ID", "FindingCode", "ObsCode", "ObsValue", "UCUMUnit", "CigarettesPerDay"]
    of_cohort = {
        "contact_activities": src.once("smokefree_activities", rp, lambda: src.up_to("contact_activities", rp).where(
            (F.col("ObsCode") == obs.CO_READING) | smokes_at_contact
        ).join(keys, list(PREGNANCY), "left_semi").select(*evidence)),
        "labour_activities": src.up_to("labour_activities", rp).join(keys, list(PREGNANCY), "left_semi"),
    }
    contacts = src.once("smokefree_contacts", rp, lambda: src.contacts.join(keys, list(PREGNANCY), "left_semi").select(*contact, "CContactDate", "RPStartDate"))
    readings = src.once("smokefree_readings", rp, lambda: co_reading_rows(src, **of_cohort, contacts=contacts).select(*PREGNANCY, "reading_date", "co_ppm"))

    def chosen(anchor: str, tag: str) -> DataFrame:
        near = den.select(*PREGNANCY, F.col(anchor).alias("_anchor")).join(readings, list(PREGNANCY)).where(
            F.abs(F.datediff("reading_date", "_anchor")) <= days
        )
        w = Window.partitionBy(*PREGNANCY).orderBy((F.col("reading_date") == F.col("_anchor")).desc(), F.col("reading_date").desc(), F.col("co_ppm").desc())
        return near.withColumn("_n", F.row_number().over(w)).where("_n = 1").select(*PREGNANCY, (F.col("co_ppm") < 4).alias(tag))

    dated = (
        of_cohort["contact_activities"].where(smokes_at_contact)
        .join(contacts.where(F.col("RPStartDate") <= F.lit(rp.start)).select(*contact, "CContactDate"), contact)
        .select(*PREGNANCY, F.col("CContactDate").alias("_date"))
        .unionByName(of_cohort["labour_activities"].where(smokes).select(*PREGNANCY, F.col("ClinInterDateMother").alias("_date")))
    )
    near = [F.abs(F.datediff("_date", anchor)) <= days for anchor in ("AntenatalAppDate", "milestone_date")]
    smoking_evidence = den.join(dated, list(PREGNANCY)).where(near[0] | near[1]).select(*PREGNANCY).distinct()
    num = (
        den.join(chosen("AntenatalAppDate", "_low_booking"), list(PREGNANCY))
        .join(chosen("milestone_date", "_low_252"), list(PREGNANCY))
        .where(F.col("_low_booking") & F.col("_low_252"))
        .join(smoking_evidence, list(PREGNANCY), "left_anti")
    )
    return publish_measure(src, rp, "Smokefree_Pregnancy", den, num, UNIT_PREGNANCY)


def induction_frame(src: Sources, rp: Period) -> DataFrame:
    """Induced onset (3-5), or onset null or 9 with a listed induction procedure, among live term singletons.

    Gated: providers pass above a rounded 5 per cent and roll-ups count passing providers only.
    """
    births = month_babies(src, rp).where(
        (F.col("PregOutcome") == "01") & F.col("GestationLengthBirth").between(259, 315) & (F.col("BirthsPerLabandDel") == 1)
    )
    procedures = src.months("labour_activities", rp.shift(-1), rp).where(
        F.trim("ProcedureCode").isin(*codes.INDUCTION_PROCEDURES) & F.col("ClinInterDateMother").between(F.lit(rp.shift(-1).start), F.lit(rp.end))
    ).select("UniqPregID").distinct().withColumn("_proc", F.lit(True))
    onset = code_int("LabourOnsetMethod")
    flagged = births.join(procedures, "UniqPregID", "left")
    induced = onset.isin(3, 4, 5) | ((onset.isNull() | (onset == 9)) & F.coalesce("_proc", F.lit(False)))
    return publish_gated(src, rp, flagged, {"Induction_Of_Labour": induced}, UNIT_PREGNANCY)


# A pregnancy qualifies for aspirin with a total weight of risk factors of at least two.
ASPIRIN_MIN_SCORE = 2


def aspirin_cohort(src: Sources, rp: Period, day: int = 119) -> DataFrame:
    """Pregnancies whose gestation reaches ``day`` within the month, from this month's booking rows.

    Rows are filtered first (positive gestation at booking, milestone in the month, not
    discharged before the month starts) and the latest remaining row per pregnancy is
    kept, by appointment date and then record number.
    """
    rows = src.month("bookings", rp).where(
        (F.col("GestAgeBooking") > 0)
        & ((F.col("GestAgeBooking") + F.datediff(F.lit(rp.start), F.col("AntenatalAppDate"))) <= day)
        & ((F.col("GestAgeBooking") + F.datediff(F.lit(rp.end), F.col("AntenatalAppDate"))) >= day)
        & (F.col("DischargeDateMatService").isNull() | (F.col("DischargeDateMatService") >= F.lit(rp.start)))
    )
    return latest_booking(rows)


def aspirin_scores(src: Sources, rp: Period, cohort: DataFrame) -> DataFrame:
    """Risk score per cohort pregnancy: the weights of its risk factors, each counted once."""
    factors = risk_factors(src, rp, cohort).groupBy(*UNIT_PREGNANCY).agg(F.sum("weight").alias("_score"))
    keys = cohort.select(*UNIT_PREGNANCY).distinct()
    return keys.join(factors, UNIT_PREGNANCY, "left").select(*UNIT_PREGNANCY, F.coalesce("_score", F.lit(0)).alias("risk_score"))


def pre_eclampsia_risk_factors(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """Every risk factor for pre-eclampsia of the pregnancies that reach 17 weeks in the month, with its weight."""
    src, rp = Sources(spark, source_dir), resolve_period(spark, source_dir, rp)
    return risk_factors(src, rp, aspirin_cohort(src, rp))


def publish_gated(
    src: Sources,
    rp: Period,
    cohort: DataFrame,
    flags: Mapping[str, Column],
    unit: Sequence[str],
    threshold: float = 5.0,
    remap: bool = True,
) -> DataFrame:
    """Providers with pass or fail on their rounded rate, and roll-ups of passing providers only.

    A provider passes when the rate of its rounded counts is above ``threshold``; a
    failing provider keeps its values with 'Fail'. Systems, regions, peer groups and
    the nation count the units of passing providers (per indicator) and carry no result.
    """
    levels = _five_levels()
    providers = publish_flags(src, rp, cohort, flags, unit, zero_fill_parents=False, levels=levels[:1], remap=remap)
    providers = providers.withColumn("Result", F.when(F.coalesce(F.col("rate"), F.lit(0.0)) > threshold, "Pass").otherwise("Fail"))
    parts = [providers]
    for name, flag in flags.items():
        passing = providers.where((F.col("Indicator") == name) & (F.col("Result") == "Pass")).select(F.col("Org_Code").alias("_passing"))
        closure = broadcast_small(_closure_map(src, rp))
        if not remap:
            closure = closure.where(F.lit(False))
        mapped = cohort.join(closure, cohort.OrgCodeProvider == closure.predecessor, "left").withColumn(
            "_passing", F.coalesce("final_successor", "OrgCodeProvider")
        ).drop("predecessor", "final_successor")
        kept = mapped.join(passing, "_passing", "left_semi").drop("_passing")
        parts.append(
            publish_flags(src, rp, kept, {name: flag}, unit, levels=levels[1:], remap=remap).withColumn("Result", F.lit(None).cast("string"))
        )
    return reduce(DataFrame.unionByName, parts)


def aspirin_frame(src: Sources, rp: Period) -> DataFrame:
    """Day-119 pregnancies of the month; numerator: booked by day 112 with a risk score of at least two.

    Providers are counted under their own codes (no merger remap) and pass when the
    rounded rate is above 5; roll-ups add up the pregnancies of passing providers only.
    """
    cohort = src.once("aspirin_cohort", rp, lambda: aspirin_cohort(src, rp))
    scored = src.once("aspirin_scored", rp, lambda: cohort.join(aspirin_scores(src, rp, cohort), UNIT_PREGNANCY, "left"))
    flag = (F.col("GestAgeBooking") <= 112) & (F.coalesce("risk_score", F.lit(0)) >= ASPIRIN_MIN_SCORE)
    return publish_gated(src, rp, scored, {"Aspirin_MeetCriteria": flag}, UNIT_PREGNANCY, remap=False)


def bmi_evidence(src: Sources, last: Period, keys: DataFrame) -> DataFrame:
    """BMI bands (ordinals from 1) of the pregnancies ``keys`` with their date and reporting month, up to ``last``.

    Evidence is a reading at a contact, a contact's finding or a diagnosis.
    """
    bmi = F.col("bmi")
    ordinal = F.lit(len(BMI_CUTS) + 1)
    for i in range(len(BMI_CUTS) - 1, -1, -1):
        ordinal = F.when(bmi < BMI_CUTS[i], i + 1).otherwise(ordinal)
    coded = F.create_map(*[F.lit(x) for pair in codes.BMI_BAND_CODES.items() for x in pair])
    contact = [*PREGNANCY, "CareConID", "UniqSubmissionID"]
    of_keys = {t: src.up_to(t, last).join(keys, list(PREGNANCY), "left_semi") for t in ("contacts", "contact_activities", "mother_records")}
    # The highest band wins, so a contact's reading and findings need one row.
    banded = F.greatest(F.when(bmi.isNotNull(), ordinal), "finding")
    found = bmi_rows(of_keys["contact_activities"], coded[F.col("FindingCode")]).select(*contact, banded.alias("band_ordinal"))
    contacts = of_keys["contacts"].select(*contact, F.col("CContactDate").alias("evidence_date"), F.col("RPStartDate").alias("evidence_month"))
    dated = found.where(F.col("band_ordinal").isNotNull()).join(contacts, contact).drop("CareConID", "UniqSubmissionID")
    diagnoses = of_keys["mother_records"].where(F.col("SourceTable") == "MSD106").select(
        *PREGNANCY, F.col("DiagDate").alias("evidence_date"), F.col("RPStartDate").alias("evidence_month"), coded[F.col("Diag")].alias("band_ordinal")
    )
    return dated.unionByName(diagnoses.where(F.col("band_ordinal").isNotNull()))


def bmi_bands(src: Sources, months: Sequence[Period], day: int = 105) -> DataFrame:
    """BMI band per month and pregnancy of the day-``day`` cohorts, from evidence submitted by then and dated by the milestone.

    The highest band wins.
    """
    cohort = milestone_cohorts(src, months, day)
    key = ["RPStartDate", *PREGNANCY]
    evidence = bmi_evidence(src, max(months), cohort.select(*PREGNANCY).distinct())
    highest = cohort.select(*key, "milestone_date").join(evidence, list(PREGNANCY)).where(
        (F.col("evidence_date") <= F.col("milestone_date")) & (F.col("evidence_month") <= F.col("RPStartDate"))
    ).groupBy(*key).agg(F.max("band_ordinal").alias("band_ordinal"))
    labels = F.create_map(*[x for i, name in enumerate(BMI_BAND_LABELS) for x in (F.lit(i + 1), F.lit(name))])
    return cohort.select(*key, "OrgCodeProvider", "milestone_date").join(highest, key, "left").withColumn("bmi_band", labels[F.col("band_ordinal")])


def bmi_band_frame(src: Sources, rp: Period) -> DataFrame:
    """BMI band per pregnancy of the month's day-105 cohort from readings, findings and diagnoses; the highest band wins."""
    return bmi_bands(src, [rp]).select("OrgCodeProvider", *PREGNANCY, "milestone_date", "band_ordinal", "bmi_band")


def _stored_bands(src: Sources, rp: Period) -> DataFrame:
    """The month's BMI bands; those of all months that the handle serves are built together."""
    months = src.serves if rp in src.serves else (rp,)
    bands = src.once("bmi_bands", months, lambda: bmi_bands(src, months))
    return bands.where(F.col("RPStartDate") == F.lit(rp.start)).drop("RPStartDate")


def bmi_series(src: Sources, months: Sequence[Period]) -> DataFrame:
    """BMI completeness and distribution of several months in one plan, each month with its own mergers and hierarchy.

    The figures equal those of :func:`bmi_completeness_frame` and :func:`bmi_distribution_frame` for each month.
    """
    final = timeline.final_providers(src, months)

    def merged(rows: DataFrame) -> DataFrame:
        links = broadcast_small(final.withColumnRenamed("predecessor", "OrgCodeProvider"))
        return rows.join(links, ["RPStartDate", "OrgCodeProvider"], "left").withColumn("provider", F.coalesce("final_successor", "OrgCodeProvider"))

    place = ["RPStartDate", "Org_Level", "Org_Code"]
    banded = merged(bmi_bands(src, months))
    banded = banded.select("RPStartDate", "provider", *PREGNANCY, "bmi_band")
    banded = banded.checkpoint() if checkpoint_dir(src.spark) is not None else banded
    submitted = merged(src.submissions.where(F.col("RPStartDate").isin(*[m.start for m in months]))).select("RPStartDate", "provider").distinct()
    places = broadcast_small(timeline.places(src, months, submitted.union(banded.select("RPStartDate", "provider")).distinct()))

    def counted(rows: DataFrame, flags: dict[str, Column]) -> DataFrame:
        numbered = {f"_{i}": flag for i, flag in enumerate(flags.values())}
        units = rows.join(places, ["RPStartDate", "provider"]).groupBy(*place, *PREGNANCY).agg(*[F.max(f).alias(n) for n, f in numbered.items()])
        sums = units.groupBy(*place).agg(F.count("*").alias("denominator"), *[F.count_if(n).alias(n) for n in numbered])
        pairs = F.array(*[F.struct(F.lit(name).alias("Indicator"), F.col(n).alias("numerator")) for name, n in zip(flags, numbered, strict=True)])
        return sums.select(*place, "denominator", F.explode(pairs).alias("_p")).select(*place, "_p.Indicator", "_p.numerator", "denominator")

    expected = places.join(submitted, ["RPStartDate", "provider"], "left_semi").select(*place, F.lit("BMI_Recorded").alias("Indicator")).distinct()
    complete = expected.join(counted(banded, {"BMI_Recorded": F.col("bmi_band").isNotNull()}), [*place, "Indicator"], "full")
    complete = with_rounding(complete.fillna(0, ["numerator", "denominator"])).withColumn("Result", F.when(F.col("rate") >= 90, "Pass").otherwise("Fail"))
    passing = complete.where((F.col("Org_Level") == PROVIDER) & (F.col("Result") == "Pass")).select("RPStartDate", F.col("Org_Code").alias("provider"))
    flags = {name: F.coalesce(F.col("bmi_band") == name, F.lit(False)) for name in BMI_BAND_LABELS} | {"Not_Recorded": F.col("bmi_band").isNull()}
    spread = with_rounding(counted(banded.join(passing, ["RPStartDate", "provider"], "left_semi"), flags)).withColumn("Result", F.lit(None).cast("string"))
    return complete.unionByName(spread)


def bmi_completeness_frame(src: Sources, rp: Period) -> DataFrame:
    """Day-105 cohort pregnancies with a BMI band, with pass (rounded rate at least 90) or fail."""
    bands = _stored_bands(src, rp)
    out = publish_measure(src, rp, "BMI_Recorded", bands, bands.where(F.col("bmi_band").isNotNull()), UNIT_PREGNANCY)
    return out.withColumn("Result", F.when(F.col("rate") >= 90, "Pass").otherwise("Fail"))


def bmi_distribution_frame(src: Sources, rp: Period) -> DataFrame:
    """Day-105 cohort over six BMI bands and not recorded, for providers passing completeness only."""
    bands = _stored_bands(src, rp)
    completeness = bmi_completeness_frame(src, rp).where((F.col("Org_Level") == PROVIDER) & (F.col("Result") == "Pass")).select(
        F.col("Org_Code").alias("_provider")
    )
    closure = broadcast_small(_closure_map(src, rp))
    mapped = bands.join(closure, bands.OrgCodeProvider == closure.predecessor, "left").withColumn(
        "_provider", F.coalesce("final_successor", "OrgCodeProvider")
    ).join(completeness, "_provider", "left_semi").join(broadcast_small(_geography(src, rp)), "_provider", "left")
    flags = {name: F.col("bmi_band") == name for name in BMI_BAND_LABELS}
    flags["Not_Recorded"] = F.col("bmi_band").isNull()
    counted = level_counts(mapped, UNIT_PREGNANCY, _five_levels(), flags)
    return counted.withColumn("numerator_rounded", round5("numerator")).withColumn("denominator_rounded", round5("denominator")).withColumn(
        "rate", F.format_string("%.1f", rate("numerator_rounded", "denominator_rounded", 100, 1))
    )


def _run(frame):
    def run(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
        return frame(Sources(spark, source_dir), resolve_period(spark, source_dir, rp))

    run.__doc__ = frame.__doc__
    return run


spontaneous_cephalic_births = _run(spontaneous_cephalic_frame)
spontaneous_cephalic_breakdown = _run(spontaneous_cephalic_breakdown_frame)
birth_settings = _run(birth_settings_frame)
birth_transfers = _run(birth_transfers_frame)
small_fetus_detection = _run(small_fetus_frame)
reduced_movement_monitoring = _run(reduced_movement_frame)
safeguarding_concerns = _run(safeguarding_frame)
family_nurse_support = _run(family_nurse_frame)
smokefree_pregnancy = _run(smokefree_frame)
induction_of_labour = _run(induction_frame)
aspirin_eligibility = _run(aspirin_frame)
bmi_band_at_booking = _run(bmi_band_frame)
bmi_completeness = _run(bmi_completeness_frame)
bmi_distribution = _run(bmi_distribution_frame)


def measure_rows(published: DataFrame) -> DataFrame:
    """A published measure in long form: one row per figure, with its raw and its rounded value."""
    figures = F.explode(F.array(*(
        F.struct(F.lit(name).alias("Currency"), F.col(raw).cast("double").alias("Raw_Value"), F.col(rounded).cast("double").alias("Value"))
        for name, raw, rounded in (
            ("Numerator", "numerator", "numerator_rounded"),
            ("Denominator", "denominator", "denominator_rounded"),
            ("Rate", "rate_unrounded", "rate"),
        )
    ))).alias("_f")
    keys = ["RPStartDate", "RPEndDate", "Org_Level", "Org_Code", "Indicator"]
    return published.select(*keys, figures).select(*keys, "_f.*")


def co_recorded_at_booking(src: Sources, rp: Period) -> tuple[DataFrame, DataFrame]:
    """The month's booked pregnancies, and those of them with a CO reading on the day of booking."""
    booked = latest_booking(src.month("bookings", rp).where(in_month("AntenatalAppDate", rp)))
    contact_key = ["UniqSubmissionID", "UniqPregID", "CareConID"]
    readings = src.month("contacts", rp).select(*contact_key, "CContactDate").join(
        src.month("contact_activities", rp).where(F.col("COMonReading").isNotNull()).select(*contact_key), contact_key, "left_semi"
    ).select("UniqPregID", F.col("CContactDate").alias("AntenatalAppDate")).distinct()
    return booked, booked.join(readings, ["UniqPregID", "AntenatalAppDate"], "left_semi")


def custom_measure_template(
    spark: SparkSession,
    source_dir: str,
    rp=None,
    cohorts: Callable[[Sources, Period], tuple[DataFrame, DataFrame]] = co_recorded_at_booking,
    indicator: str = "CO_Recorded_At_Booking",
    unit: Sequence[str] = tuple(UNIT_PREGNANCY),
) -> DataFrame:
    """Publishes any cohort: ``cohorts`` gives the denominator and the numerator, with ``OrgCodeProvider`` and ``unit``.

    They go through successor closure, five levels, zero-filled submitters and rounding.
    """
    src = Sources(spark, source_dir)
    rp = resolve_period(spark, source_dir, rp)
    return measure_rows(publish_measure(src, rp, indicator, *cohorts(src, rp), unit))
