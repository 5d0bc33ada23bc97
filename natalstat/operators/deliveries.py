"""Delivery-level derivations: genital tract trauma, Robson groups and the delivery base.

A delivery is a labour record (``LabourDeliveryID``) within one submission. Its
babies and labour activities share the submission, so every join here is an
equi-join on (``UniqSubmissionID``, ``LabourDeliveryID``) that Spark shuffles on the
labour id; activities are reduced to a handful of Boolean flags per labour before
they meet the babies, so no join multiplies activity rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalstat.functions import codes
from natalstat.functions.periods import Period
from natalstat.operators.sizing import broadcast_small
from natalstat.operators.versions import latest_submission_ids
from natalstat.plans.common import code_int, in_month
from natalstat.sources.tables import Sources

LABOUR = ["UniqSubmissionID", "LabourDeliveryID"]
NO_LESION = "No traumatic lesion reported"
ANY_LESION = "At least one traumatic lesion"

# Genital tract lesion types in the order they are tested: the first type present on
# any activity of the delivery names it. Each entry is (label, lesion codes); the
# last type is a procedure code rather than a lesion code.
LESION_TYPES = (
    ("Labial tear", ("249221003",)),
    ("Vaginal tear", ("262935001",)),
    ("Perineal tear - first degree", ("57759005",)),
    ("Perineal tear - second degree", ("6234006",)),
    ("Perineal tear - third degree", ("10217006",)),
    ("Perineal tear - fourth degree", ("399031001",)),
    ("Episiotomy", ("15413009", "17860005", "236992007", "25828002", "26313002", "288194000", "40219000", "85548006")),
    ("Cervical tear", ("199972004",)),
    ("Urethral tear", ("237329006",)),
    ("Clitoral tear", ("1105801000000107",)),
    ("Anterior incision", ("63407004",)),
)
DEFIBULATION = ("Defibulation", "893721000000103")

# Procedures that count as an induction of labour in the Robson classification.
ROBSON_INDUCTION_PROCEDURES = (
    "408818004", "177129005", "288191008", "288190009", "288189000", "31208007",
    "177135005", "177136006", "236971007", "308037008", "236958009",
)

# Robson ten-group labels (group 8, multiple pregnancies, is not derived).
ROBSON_LABELS = {
    1: "Group 1 - Nulliparous, single cephalic, >= 37 weeks, spontaneous labour",
    2: "Group 2 - Nulliparous, single cephalic, >= 37 weeks, induced or caesarean before labour",
    3: "Group 3 - Multiparous (excluding previous caesareans), single cephalic, >= 37 weeks, spontaneous labour",
    4: "Group 4 - Multiparous (excluding previous caesareans), single cephalic, >= 37 weeks, induced or caesarean before labour",
    5: "Group 5 - Previous caesarean, single cephalic >= 37 weeks",
    6: "Group 6 - All nulliparous breeches",
    7: "Group 7 - All multiparous breeches (including previous caesareans)",
    9: "Group 9 - All abnormal lies (including previous caesareans)",
    10: "Group 10 - All single cephalic, <= 36 weeks (including previous caesareans)",
}


def method_group(method: Column) -> Column:
    """Delivery method group of a baby's delivery method code (0-9)."""
    return (
        F.when(method.isin(0, 1, 5), "Spontaneous")
        .when(method.isin(2, 3, 4, 6), "Instrumental")
        .when(method == 7, "Elective caesarean section")
        .when(method == 8, "Emergency caesarean section")
        .when(method == 9, "Other")
        .otherwise("Missing Value / Value outside reporting parameters")
    )


def co_band(reading: Column) -> Column:
    """Band of a carbon monoxide monitor reading in ppm."""
    return (
        F.when(reading == 0, "0 ppm")
        .when((reading > 0) & (reading < 4), "Between 0 and 4 ppm")
        .when(reading >= 4, "4 and over ppm")
        .otherwise("Missing Value / Value outside reporting parameters")
    )


def month_latest_babies(src: Sources, rp: Period) -> DataFrame:
    """Babies born in the month, from each provider's latest submission for it."""
    ids = latest_submission_ids(src.submissions, rp).select("UniqSubmissionID")
    return (
        src.month("babies", rp)
        .where(in_month("PersonBirthDateBaby", rp))
        .join(broadcast_small(ids), "UniqSubmissionID", "left_semi")
    )


def genital_trauma(src: Sources, rp: Period) -> DataFrame:
    """First lesion type per vaginal delivery of the month, plus an any-or-none group.

    Deliveries qualify when one of their babies was born by method 0-4 and none by
    method 5-6. Lesion types are tested in their list order, not by severity; a
    delivery with activities but no listed lesion is 'No traumatic lesion reported'.
    Only deliveries with at least one labour activity appear.
    """
    babies = month_latest_babies(src, rp)
    method = code_int("DeliveryMethodCode")
    qualifying = (
        babies.groupBy("OrgCodeProvider", *LABOUR)
        .agg(
            F.max(method.isin(0, 1, 2, 3, 4).cast("int")).alias("_vaginal"),
            F.max(method.isin(5, 6).cast("int")).alias("_excluded"),
        )
        .where((F.col("_vaginal") == 1) & (F.coalesce(F.col("_excluded"), F.lit(0)) == 0))
        .drop("_vaginal", "_excluded")
    )
    lesion = F.col("GenitalTractTraumaticLesion")
    flags = [F.max(lesion.isin(*cs).cast("int")).alias(f"_l{i}") for i, (_, cs) in enumerate(LESION_TYPES)]
    flags.append(F.max((F.col("ProcedureCode") == DEFIBULATION[1]).cast("int")).alias("_defib"))
    per_labour = (
        src.month("labour_activities", rp)
        .select(*LABOUR, "GenitalTractTraumaticLesion", "ProcedureCode")
        .groupBy(*LABOUR)
        .agg(*flags)
    )
    label = None
    for i, (name, _) in enumerate(LESION_TYPES):
        cond = F.col(f"_l{i}") == 1
        label = F.when(cond, name) if label is None else label.when(cond, name)
    label = label.when(F.col("_defib") == 1, DEFIBULATION[0]).otherwise(NO_LESION)
    return qualifying.join(per_labour, LABOUR).select(
        "OrgCodeProvider",
        *LABOUR,
        label.alias("GenitalTractTraumaticLesion"),
        F.when(label == NO_LESION, NO_LESION).otherwise(ANY_LESION).alias("GenitalTractTraumaticLesionGroup"),
    )


def robson_groups(src: Sources, rp: Period) -> DataFrame:
    """Robson groups of the month's deliveries: one row per delivery and matching group.

    A delivery can match several groups, and group 8 is not derived. Parity and
    previous caesareans come from the booking in the same submission, presentation
    and gestation from the delivery's babies, onset from the labour. For groups 1-4
    the delivery needs a labour activity; spontaneous groups (1, 3) need an activity
    whose procedure is not an induction, and an onset method of 1 and never 2-5 on
    any record of the delivery.
    """
    labours = src.month("labours", rp).select(
        *LABOUR, "UniqPregID", "LabourOnsetMethod", "LabourOnsetDate", "CaesareanDate"
    )
    bookings = src.month("bookings", rp).select(
        "UniqSubmissionID", "UniqPregID", "PreviousLiveBirths", "PreviousCaesareanSections"
    )
    babies = src.month("babies", rp).select(*LABOUR, "FetusPresentation", "GestationLengthBirth")
    proc = F.col("ProcedureCode")
    acts = (
        src.month("labour_activities", rp)
        .groupBy(*LABOUR)
        .agg(
            F.max((proc.isNull() | ~proc.isin(*ROBSON_INDUCTION_PROCEDURES)).cast("int")).alias("_non_induction"),
            F.max(proc.isin(*ROBSON_INDUCTION_PROCEDURES).cast("int")).alias("_induction"),
        )
    )
    onset = code_int("LabourOnsetMethod")
    history = (
        src.labours.select("LabourDeliveryID", onset.alias("_onset"))
        .groupBy("LabourDeliveryID")
        .agg(
            F.max((F.col("_onset") == 1).cast("int")).alias("_ever_spontaneous"),
            F.max(F.col("_onset").isin(2, 3, 4, 5).cast("int")).alias("_ever_induced"),
        )
    )
    rows = (
        labours.join(bookings, ["UniqSubmissionID", "UniqPregID"])
        .join(babies, LABOUR)
        .join(acts, LABOUR, "left")
        .join(history, "LabourDeliveryID", "left")
    )
    plb, pcs = F.col("PreviousLiveBirths"), F.col("PreviousCaesareanSections")
    pres, gest = F.col("FetusPresentation"), F.col("GestationLengthBirth")
    term_cephalic = (pres == "01") & gest.between(259, 315)
    has_act = F.col("_non_induction").isNotNull()
    spontaneous = (
        F.col("LabourOnsetDate").isNotNull()
        & (F.col("_non_induction") == 1)
        & (F.col("CaesareanDate").isNull() | (F.col("CaesareanDate") > F.col("LabourOnsetDate")))
        & (F.col("_ever_spontaneous") == 1)
        & (F.coalesce(F.col("_ever_induced"), F.lit(0)) == 0)
    )
    induced = has_act & (
        (F.col("_induction") == 1)
        | onset.isin(2, 3, 4, 5)
        | (F.col("CaesareanDate").isNotNull() & F.col("LabourOnsetDate").isNull())
    )
    multiparous = (plb > 0) & (plb <= 40)
    known = plb.isNotNull() & pcs.isNotNull() & onset.isNotNull() & gest.isNotNull()
    tests = {
        1: (plb == 0) & term_cephalic & spontaneous,
        2: (plb == 0) & term_cephalic & induced,
        3: multiparous & (pcs == 0) & term_cephalic & spontaneous,
        4: multiparous & (pcs == 0) & term_cephalic & induced,
        5: multiparous & pcs.between(1, 20) & (pcs <= plb) & term_cephalic,
        6: (plb == 0) & (pres == "02") & gest.isNotNull() & onset.isNotNull(),
        7: multiparous & (pres == "02") & known,
        9: (pres == "03") & known,
        10: (pres == "01") & gest.between(141, 258) & known,
    }
    matched = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(g)) for g, cond in tests.items()])
    )
    labels = F.create_map(*[x for g, name in ROBSON_LABELS.items() for x in (F.lit(g), F.lit(name))])
    return (
        rows.select(*LABOUR, F.explode(matched).alias("robson_group"))
        .distinct()
        .withColumn("RobsonGroup", labels[F.col("robson_group")])
    )


def deliveries_base(src: Sources, rp: Period) -> DataFrame:
    """One row per mother, baby delivery method group, lesion and CO band for the month's deliveries.

    Deliveries come from the latest submissions, with babies born in the month. The
    CO band comes from monitor readings at contacts on the labour onset or caesarean
    date (missing when there is none); the lesion columns are null for deliveries
    that are not vaginal births with labour activities.
    """
    ids = latest_submission_ids(src.submissions, rp).select("UniqSubmissionID")
    labours = (
        src.month("labours", rp)
        .join(broadcast_small(ids), "UniqSubmissionID", "left_semi")
        .select(*LABOUR, "OrgCodeProvider", "Person_ID_Mother", "UniqPregID", "LabourOnsetDate", "CaesareanDate")
    )
    babies = src.month("babies", rp).where(in_month("PersonBirthDateBaby", rp)).select(*LABOUR, "DeliveryMethodCode")
    contact_key = ["UniqSubmissionID", "UniqPregID", "CareConID"]
    readings = (
        src.month("contact_activities", rp)
        .where(F.col("COMonReading").isNotNull())
        .select(*contact_key, "COMonReading")
        .join(src.month("contacts", rp).select(*contact_key, "CContactDate"), contact_key)
        .select("UniqSubmissionID", "UniqPregID", "CContactDate", "COMonReading")
    )
    at_labour = labours.join(readings, ["UniqSubmissionID", "UniqPregID"]).where(
        (F.col("CContactDate") == F.col("LabourOnsetDate")) | (F.col("CContactDate") == F.col("CaesareanDate"))
    ).select(*LABOUR, "COMonReading")
    trauma = genital_trauma(src, rp).drop("OrgCodeProvider")
    rows = (
        labours.join(babies, LABOUR)
        .join(at_labour, LABOUR, "left")
        .join(trauma, LABOUR, "left")
    )
    return rows.select(
        "OrgCodeProvider",
        "Person_ID_Mother",
        *LABOUR,
        method_group(code_int("DeliveryMethodCode")).alias("DeliveryMethodBabyGroup"),
        "GenitalTractTraumaticLesion",
        "GenitalTractTraumaticLesionGroup",
        co_band(F.col("COMonReading")).alias("CO_Concentration_Delivery"),
    ).distinct()
