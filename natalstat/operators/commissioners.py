"""The commissioner responsible for a woman, from her practice registrations.

Up to June 2022 the commissioner of her area was responsible, since then that of her practice; a
registration row carries both, and the month decides which column counts. Registrations and
commissioner names are joined as they were valid at the end of each month, so one plan serves any
number of months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalstat.operators.sizing import broadcast_small
from natalstat.operators.versions import pick_latest

UNKNOWN = "Unknown"
# First reporting month in which the practice's commissioner counts.
PRACTICE_SINCE = dt.date(2022, 7, 1)


def registrations(records: DataFrame) -> DataFrame:
    """``UniqSubmissionID, RecordNumber, RPStartDate, commissioner`` of registrations current at the end of their month.

    A woman with several current registrations has a row for each; ``started`` and ``row`` tell the newest.
    """
    end = F.last_day("RPStartDate")
    closed, began = F.col("EndDateGMPReg"), F.col("StartDateGMPReg")
    current = closed.isNull() | ((closed > end) & (began.isNull() | (began < end)))
    responsible = F.when(F.col("RPStartDate") < F.lit(PRACTICE_SINCE), F.col("CCGResponsibilityMother")).otherwise(F.col("OrgIDSubICBLocGP"))
    return records.where((F.col("SourceTable") == "MSD002") & current).select(
        "UniqSubmissionID", "RecordNumber", "Person_ID_Mother", "RPStartDate", F.coalesce(responsible, F.lit(UNKNOWN)).alias("commissioner"),
        began.alias("started"), F.col("MotherRecord_ID").alias("row"),
    )


def with_names(rows: DataFrame, reference_lists: DataFrame) -> DataFrame:
    """Adds ``commissioner_name`` as valid at the end of each row's month, 'Unknown' where none is listed."""
    names = reference_lists.where(F.col("ListName") == "commissioners").select(
        F.col("Code").alias("commissioner"), F.col("Name").alias("_name"), F.col("StartDate").alias("_from"), F.col("EndDate").alias("_to")
    )
    keys, end = ["RPStartDate", "commissioner"], F.last_day("RPStartDate")
    valid = rows.select(*keys).distinct().join(broadcast_small(names), "commissioner").where(
        (F.col("_from") <= end) & (F.col("_to").isNull() | (F.col("_to") > end))
    )
    chosen = pick_latest(valid, keys, [F.desc("_from"), "_name"]).select(*keys, F.col("_name").alias("commissioner_name"))
    return rows.join(broadcast_small(chosen), keys, "left").withColumn("commissioner_name", F.coalesce("commissioner_name", F.lit(UNKNOWN)))
