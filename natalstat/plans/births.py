"""Birth measures from baby and labour records: modes of birth and preterm shares.

Both start from the babies born in the reporting month, joined to their labour
record in the same submission (which carries plurality), and count mothers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalstat.functions.periods import Period, resolve_period
from natalstat.operators.publish import NATIONAL, NATIONAL_CODE, PROVIDER, level_counts, provider_counts, sum_rollup, with_rounding
from natalstat.operators.versions import keep_max
from natalstat.plans.common import code_int, in_month, select_measure
from natalstat.sources.tables import Sources


def month_births(src: Sources, rp: Period) -> DataFrame:
    """Babies of the month's submissions born in the month, with their labour's plurality.

    The labour row shares the baby's submission, so it is read for the same month and
    the month filter reaches both scans.
    """
    babies = src.month("babies", rp).where(in_month("PersonBirthDateBaby", rp))
    labours = src.month("labours", rp).select("LabourDeliveryID", "UniqSubmissionID", "BirthsPerLabandDel", "LabourOnsetMethod", "LabourOnsetDate", "CaesareanDate", "SettingIntraCare")
    return babies.join(labours, ["LabourDeliveryID", "UniqSubmissionID"])


# Modes of birth published, by delivery method code (0-9): the name and the codes.
BIRTH_MODE_CODES = {
    "Spontaneous": [0, 1],
    "Instrumental": [2, 3, 4],
    "Forceps": [2, 3],
    "Ventouse": [4],
    "Caesarean": [7, 8],
    "Planned_Caesarean": [7],
    "Emergency_Caesarean": [8],
}


def birth_modes_frame(src: Sources, rp: Period) -> DataFrame:
    """Shares of mothers of live term singletons by mode of birth, per provider and nationally.

    Cohort: live births (outcome 01) at 259-315 days from singleton labours; each
    mother counts on the rows of her newest submission. Indicators overlap (a
    forceps birth is also instrumental). National counts add the provider counts.
    """
    cohort = month_births(src, rp).where(
        (F.col("PregOutcome") == "01")
        & F.col("GestationLengthBirth").between(259, 315)
        & (F.col("BirthsPerLabandDel") == 1)
    )
    cohort = keep_max(cohort, ["Person_ID_Mother"], "UniqSubmissionID")
    method = code_int("DeliveryMethodCode")
    flags = {name: method.isin(codes) for name, codes in BIRTH_MODE_CODES.items()}
    known = [c for codes in BIRTH_MODE_CODES.values() for c in codes]
    flags["Other_Unknown"] = method.isNull() | ~method.isin(known)
    per_provider = provider_counts(cohort, ["Person_ID_Mother"], "OrgCodeProvider", flags)
    provider_rows = per_provider.select(
        F.lit(PROVIDER).alias("Org_Level"), F.col("OrgCodeProvider").alias("Org_Code"), "Indicator", "numerator", "denominator"
    )
    national = sum_rollup(per_provider, [(NATIONAL, F.lit(NATIONAL_CODE))])
    return select_measure(with_rounding(provider_rows.unionByName(national)))


def birth_modes(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """Modes of birth for the reporting month ``rp`` (default: newest submitted month)."""
    return birth_modes_frame(Sources(spark, source_dir), resolve_period(spark, source_dir, rp))


def sbl_preterm_births_frame(src: Sources, rp: Period) -> DataFrame:
    """Shares of mothers of registrable singleton births over 154 days born at 155-167 and 168-258 days.

    Counts distinct mothers again at each level, so a mother seen at two providers
    counts once nationally. Rows appear only where the denominator is positive.
    """
    cohort = month_births(src, rp).where(
        F.col("PregOutcome").isin("01", "02", "03", "04")
        & (F.col("GestationLengthBirth") > 154)
        & (F.col("BirthsPerLabandDel") == 1)
    )
    gest = F.col("GestationLengthBirth")
    flags = {"Preterm_155_167": gest.between(155, 167), "Preterm_168_258": gest.between(168, 258)}
    levels = [(PROVIDER, F.col("OrgCodeProvider")), (NATIONAL, F.lit(NATIONAL_CODE))]
    counted = level_counts(cohort, ["Person_ID_Mother"], levels, flags)
    return select_measure(with_rounding(counted))


def sbl_preterm_births(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    return sbl_preterm_births_frame(Sources(spark, source_dir), resolve_period(spark, source_dir, rp))
