"""Risk factors for pre-eclampsia: weighted criteria from coded and from numeric evidence.

Coded factors come from a list that names, for each code, the submitted table it counts in, the
factor it shows and its weight; one equi-join on table and code matches them all, so a longer list
costs no further plan. The other factors are conditions on bookings, scans and BMI readings.
A factor counts once however often it is recorded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalstat.functions.periods import Period
from natalstat.operators.sizing import broadcast_small
from natalstat.plans.readings import bmi_rows
from natalstat.session import checkpoint_dir
from natalstat.sources.tables import Sources

PREGNANCY = ["Person_ID_Mother", "UniqPregID"]
HIGH_AGE_MONTHS = 480
HIGH_BMI = 35.0
SEVERE_OBESITY = "408512008"
# Days around the first booking appointment within which BMI evidence counts.
BMI_DAYS = 6


def coded_factors(records: DataFrame, code_list: DataFrame) -> DataFrame:
    """``PREGNANCY, factor, weight`` for records whose code stands in the list for their submitted table."""
    listed = code_list.where(F.col("ListName") == "risk_factor_codes").select(
        F.col("Text").alias("SourceTable"), F.col("Code").alias("_code"), F.col("Item").alias("factor"), F.col("Number").cast("int").alias("weight")
    )
    code = F.when(F.col("SourceTable") == "MSD106", F.col("Diag")).when(F.col("SourceTable") == "MSD107", F.col("PrevDiag"))
    coded = records.withColumn("_code", code.when(F.col("SourceTable") == "MSD108", F.col("Situation")))
    return coded.join(broadcast_small(listed), ["SourceTable", "_code"]).select(*PREGNANCY, "factor", "weight")


def risk_factors(src: Sources, rp: Period, cohort: DataFrame) -> DataFrame:
    """One row per pregnancy of ``cohort`` and factor found in its records up to the month, with the factor's weight.

    Every table is first restricted to the cohort's pregnancies, so no join multiplies the history of others.
    """
    keys = cohort.select(*PREGNANCY).distinct()

    def own(table: str) -> DataFrame:
        return src.up_to(table, rp).join(keys, PREGNANCY, "left_semi")

    def stored(rows: DataFrame) -> DataFrame:
        return rows.checkpoint() if checkpoint_dir(src.spark) is not None else rows

    # Several factors read these two.
    bookings = stored(own("bookings").select(*PREGNANCY, "UniqSubmissionID", "PreviousLiveBirths", "PreviousStillBirths", "EDDAgreed", "AntenatalAppDate"))
    records = stored(own("mother_records").select(*PREGNANCY, "SourceTable", "NoFetusesDatingUltrasound", "Diag", "DiagDate", "PrevDiag", "Situation"))
    activities = own("contact_activities")
    first = bookings.where(F.col("PreviousLiveBirths") + F.col("PreviousStillBirths") == 0)
    multiple = records.where((F.col("SourceTable") == "MSD103") & (F.col("NoFetusesDatingUltrasound") > 1))
    births = src.up_to("mothers", rp).select("Person_ID_Mother", "UniqSubmissionID", "PersonBirthDateMother")
    older = bookings.join(births, ["Person_ID_Mother", "UniqSubmissionID"]).where(
        F.col("EDDAgreed") >= F.add_months("PersonBirthDateMother", HIGH_AGE_MONTHS)
    )
    contact = [*PREGNANCY, "CareConID", "UniqSubmissionID"]
    severe = F.when(F.col("FindingCode") == SEVERE_OBESITY, F.lit(True))
    heavy = bmi_rows(activities, severe).where((F.col("bmi") >= HIGH_BMI) | F.col("finding")).select(*contact)
    heavy = heavy.join(own("contacts").select(*contact, F.col("CContactDate").alias("_date")), contact).select(*PREGNANCY, "_date")
    diagnosed = records.where((F.col("SourceTable") == "MSD106") & (F.col("Diag") == SEVERE_OBESITY))
    appointments = bookings.groupBy(*PREGNANCY).agg(F.min("AntenatalAppDate").alias("_first"))
    heavy = heavy.unionByName(diagnosed.select(*PREGNANCY, F.col("DiagDate").alias("_date"))).join(appointments, PREGNANCY).where(
        F.abs(F.datediff("_date", "_first")) <= BMI_DAYS
    )
    single = {"First pregnancy": first, "Multiple pregnancy": multiple, "Aged 40 or over": older, "BMI 35 or over": heavy}
    rows = [df.select(*PREGNANCY, F.lit(name).alias("factor"), F.lit(1).alias("weight")) for name, df in single.items()]
    found = reduce(DataFrame.unionByName, rows, coded_factors(records, src.reference_lists))
    return found.groupBy(*PREGNANCY, "factor").agg(F.max("weight").alias("weight"))
