"""Choosing record versions: latest submissions and latest rows per key.

A pregnancy recurs in every monthly submission while it is open, and a provider can
resubmit a month under a higher submission id. These operators pick one version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalstat.functions.periods import Period
from natalstat.operators.organisations import merger_edges
from natalstat.operators.sizing import broadcast_small


def _cols(cols: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def pick_latest(df: DataFrame, keys: Sequence[str], order: Sequence, keep_ties: bool = False) -> DataFrame:
    """Keep the first row per key in ``order`` (columns or sort expressions).

    ``keep_ties=True`` uses ``rank`` so rows tied on the whole order all survive;
    otherwise ``row_number`` keeps exactly one and the order should end in a row id.
    Spark plans this as a shuffle on the keys plus a per-group top-1 limit.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    fn = F.rank() if keep_ties else F.row_number()
    return df.withColumn("_pick", fn.over(w)).where(F.col("_pick") == 1).drop("_pick")


def keep_max(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Keep every row whose ``column`` equals the maximum within its key group."""
    w = Window.partitionBy(*keys)
    return df.withColumn("_max", F.max(column).over(w)).where(F.col(column) == F.col("_max")).drop("_max")


def latest_submission_ids(submissions: DataFrame, rp: Period) -> DataFrame:
    """Highest ``UniqSubmissionID`` per provider for one month.

    The header table has one row per submission, so this is tiny; callers join it
    to record tables with a broadcast semi join.
    """
    return (
        submissions.where(F.col("RPStartDate") == F.lit(rp.start))
        .groupBy("OrgCodeProvider")
        .agg(F.max("UniqSubmissionID").alias("UniqSubmissionID"))
    )


def latest_submissions(submissions: DataFrame, org_links: DataFrame, rp: Period) -> DataFrame:
    """Latest submission per provider and the merged provider it counts under.

    One-hop merger remap: a provider that is the predecessor of a type ``P`` link open
    at the period end (open < end <= close) counts under the successor; a provider
    with several successors gives one row per successor.
    """
    month = submissions.where(F.col("RPStartDate") == F.lit(rp.start))
    latest = (
        month.withColumn("_max", F.max("UniqSubmissionID").over(Window.partitionBy("OrgCodeProvider")))
        .where(F.col("UniqSubmissionID") == F.col("_max"))
        .select("OrgCodeProvider", "UniqSubmissionID", "SubmittedAt")
    )
    edges = merger_edges(org_links, rp)
    return (
        latest.join(broadcast_small(edges), latest.OrgCodeProvider == edges.predecessor, "left")
        .select(
            "OrgCodeProvider",
            F.coalesce("successor", "OrgCodeProvider").alias("merged_provider"),
            "UniqSubmissionID",
            "SubmittedAt",
        )
        .dropDuplicates(["OrgCodeProvider", "merged_provider"])
    )


def latest_rows(records: DataFrame, submissions: DataFrame, rp: Period) -> DataFrame:
    """Rows of ``records`` for the month that belong to each provider's latest submission."""
    ids = latest_submission_ids(submissions, rp).select("UniqSubmissionID")
    return records.where(F.col("RPStartDate") == F.lit(rp.start)).join(
        broadcast_small(ids), "UniqSubmissionID", "left_semi"
    )
