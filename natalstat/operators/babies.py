"""Baby-level derivations from baby care activities: birth weight and five-minute Apgar.

Both take a baby-activity DataFrame (one row per observation on a baby, keyed by
``Person_ID_Baby, Person_ID_Mother, UniqPregID, RecordNumber`` and a row id
``MSD405_ID``) and the babies table, so a caller can supply the activity records
from whichever store holds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalstat.operators.sizing import broadcast_small
from natalstat.operators.versions import pick_latest

# Observation codes for a birth weight (counted on any day) and for a body weight
# (counted only when taken on the day of birth).
BIRTH_WEIGHT_CODES = ("364589006", "636..")
BODY_WEIGHT_CODES = ("27113001", "22A..")
# Observation codes for a weight centile.
WEIGHT_CENTILE_CODES = (
    "170005003", "248356008", "301332001", "301334000", "926111000000100", ".647.", "64k..", "X76CL", "Xa7wH", "Xa7wJ", "Xabdv",
)
# The last completed week with a centile weight of its own.
LAST_CENTILE_WEEK = 40
# Observation code for the Apgar score at five minutes.
APGAR_5_MINUTES = "169909004"

BABY_KEY = ["Person_ID_Baby", "Person_ID_Mother", "UniqPregID", "RecordNumber"]


def birthweight(activities: DataFrame, babies: DataFrame) -> DataFrame:
    """Birth weight in whole grams per baby record.

    Values in g are rounded, values in kg (``KG`` or ``KILOGRAMS``) are multiplied by
    1000 and rounded; negative or non-numeric values are ignored. Of the usable rows
    of a baby record the one with the highest activity row id wins (then the highest
    baby row id); rows tied on both are all kept.
    """
    value = F.expr("try_cast(ObsValue as double)")
    unit = F.upper(F.trim(F.col("UCUMUnit")))
    grams = F.when(unit == "G", F.round(value)).when(unit.isin("KG", "KILOGRAMS"), F.round(value * 1000))
    any_day = F.col("ObsCode").isin(*BIRTH_WEIGHT_CODES)
    birth_day = F.col("ObsCode").isin(*BODY_WEIGHT_CODES) & (F.col("ClinInterDateBaby") == F.col("PersonBirthDateBaby"))
    joined = activities.join(babies.select(*BABY_KEY, "MSD401_ID", "PersonBirthDateBaby"), BABY_KEY)
    derived = joined.select(
        *BABY_KEY,
        "MSD401_ID",
        "MSD405_ID",
        F.when((value >= 0) & (any_day | birth_day), grams).cast("long").alias("birthweight_grams"),
    ).where(F.col("birthweight_grams").isNotNull())
    w = Window.partitionBy(*BABY_KEY).orderBy(F.col("MSD405_ID").desc(), F.col("MSD401_ID").desc())
    return derived.withColumn("_r", F.rank().over(w)).where("_r = 1").drop("_r")


def below_centile(activities: DataFrame, births: DataFrame, thresholds: DataFrame, centile: int) -> DataFrame:
    """``Person_ID_Baby`` of the births whose weight is below the centile.

    ``births`` has one row per baby; ``thresholds`` has completed weeks (``Code``), sex (``Item``)
    and grams (``Number``). A recorded centile decides; a baby without one is judged by its weight.
    Of several observations the one nearest to the birth counts, then the newest. Births past the
    last week in the table are held against that week, a baby of unknown sex against the lower weight.
    """
    value = F.col("ObsValue").try_cast("double")
    unit = F.upper(F.trim(F.col("UCUMUnit")))
    grams = F.when(unit == "G", value).when(unit.isin("KG", "KILOGRAMS"), value * 1000)
    birth_day = F.col("ClinInterDateBaby") == F.col("PersonBirthDateBaby")
    weighed = F.col("ObsCode").isin(*BIRTH_WEIGHT_CODES) | (F.col("ObsCode").isin(*BODY_WEIGHT_CODES) & birth_day)
    recorded = F.col("ObsCode").isin(*WEIGHT_CENTILE_CODES) & value.between(0, 100)
    about = births.select("Person_ID_Baby", "PersonBirthDateBaby", "GestationLengthBirth", "PersonPhenSex")
    seen = (
        activities.where(F.col("ObsCode").isin(*BIRTH_WEIGHT_CODES, *BODY_WEIGHT_CODES, *WEIGHT_CENTILE_CODES))
        .join(about, "Person_ID_Baby")
        .where(F.col("ClinInterDateBaby") >= F.col("PersonBirthDateBaby"))
        .withColumn("_centile", F.when(recorded, value))
        .withColumn("_grams", F.when(weighed & grams.between(0, 10_000), grams))
        .where("_centile is not null or _grams is not null")
    )
    order = [F.col("_centile").isNull(), F.datediff("ClinInterDateBaby", "PersonBirthDateBaby"), F.desc("RecordNumber"), F.desc("MSD405_ID"), "_centile", "_grams"]
    chosen = pick_latest(seen, ["Person_ID_Baby"], order)
    by_week = thresholds.groupBy(F.col("Code").cast("int").alias("_week")).agg(
        F.min(F.when(F.col("Item") == "1", F.col("Number"))).alias("_male"),
        F.min(F.when(F.col("Item") == "2", F.col("Number"))).alias("_female"),
    )
    limit = F.when(F.col("PersonPhenSex") == "1", F.col("_male")).when(F.col("PersonPhenSex") == "2", F.col("_female")).otherwise(F.least("_male", "_female"))
    return (
        chosen.withColumn("_week", F.least(F.floor(F.col("GestationLengthBirth") / 7), F.lit(LAST_CENTILE_WEEK)).cast("int"))
        .join(broadcast_small(by_week), "_week", "left")
        .where(F.when(F.col("_centile").isNotNull(), F.col("_centile") < centile).otherwise(F.col("_grams") < limit))
        .select("Person_ID_Baby")
    )


def apgar_five_minutes(activities: DataFrame, babies: DataFrame) -> DataFrame:
    """Five-minute Apgar score per baby and submission.

    Among the baby's five-minute Apgar activities, the lowest activity id
    (``CareActIDBaby``) is taken, then the highest row id.
    """
    joined = activities.where(F.col("MasterSnomedCTObsCode") == APGAR_5_MINUTES).join(
        babies.select(*BABY_KEY, "PersonBirthDateBaby"), BABY_KEY
    )
    w = Window.partitionBy("UniqPregID", "Person_ID_Baby", "Person_ID_Mother", "UniqSubmissionID").orderBy(
        F.col("CareActIDBaby").asc(), F.col("MSD405_ID").desc()
    )
    return (
        joined.withColumn("_n", F.row_number().over(w))
        .where("_n = 1")
        .select(
            "OrgCodeProvider",
            "Person_ID_Baby",
            "Person_ID_Mother",
            "UniqPregID",
            "UniqSubmissionID",
            "RecordNumber",
            "CareActIDBaby",
            "MSD405_ID",
            F.expr("try_cast(ApgarScore as double)").alias("ApgarScore"),
        )
    )


def weight_and_apgar(babies: DataFrame, activities: DataFrame) -> DataFrame:
    """Adds ``birthweight_grams`` and ``ApgarScore`` (at five minutes) to ``babies`` from the activities of the same submission.

    A usable weight is a number of 0 or more in g or kg, recorded as birth weight or as weight on the birth date;
    the newest activity's counts, then the heaviest. Of the scores, that of the lowest activity id counts, whether or
    not it is a possible one.
    """
    key = ["UniqSubmissionID", "Person_ID_Baby"]
    value, unit = F.col("ObsValue").try_cast("double"), F.upper("UCUMUnit")
    grams = F.when(unit == "G", F.round(value)).when(unit.isin("KG", "KILOGRAMS"), F.round(value * 1000))
    on_birth_date = F.col("ObsCode").isin(*BODY_WEIGHT_CODES) & (F.col("ClinInterDateBaby") == F.col("PersonBirthDateBaby"))
    weighed = activities.where(F.col("ObsCode").isin(*BIRTH_WEIGHT_CODES, *BODY_WEIGHT_CODES)).join(
        babies.select(*key, "PersonBirthDateBaby").distinct(), key
    ).where((F.col("ObsCode").isin(*BIRTH_WEIGHT_CODES) | on_birth_date) & (value >= 0) & grams.isNotNull())
    weights = pick_latest(weighed.select(*key, "MSD405_ID", grams.alias("birthweight_grams")), key, [F.desc("MSD405_ID"), F.desc("birthweight_grams")])
    scored = activities.where(F.col("MasterSnomedCTObsCode") == APGAR_5_MINUTES).withColumn("ApgarScore", F.col("ApgarScore").try_cast("double"))
    scores = pick_latest(scored, key, ["CareActIDBaby", F.desc("MSD405_ID"), F.asc_nulls_last("ApgarScore")])
    return babies.join(weights.select(*key, "birthweight_grams"), key, "left").join(scores.select(*key, "ApgarScore"), key, "left")
