"""Organisations as they were in each of several months, for jobs that cover many months in one plan.

Every link and unit is joined to the months in which it holds, and the month becomes part of each
key. The tables are reference data: a few hundred rows a month.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalstat.functions.periods import Period
from natalstat.operators import organisations as orgs
from natalstat.operators.publish import NATIONAL, NATIONAL_CODE, PEER_LEVEL, PROVIDER, REGION_LEVEL, SYSTEM_LEVEL
from natalstat.operators.sizing import broadcast_small
from natalstat.session import checkpoint_dir
from natalstat.sources.tables import Sources


def _months(src: Sources, months: Sequence[Period]) -> DataFrame:
    return broadcast_small(src.spark.createDataFrame([(m.start, m.end) for m in months], "RPStartDate date, month_end date"))


def final_providers(src: Sources, months: Sequence[Period]) -> DataFrame:
    """``RPStartDate, predecessor, final_successor``: the end of each merger chain in each month."""
    valid = (F.col("REL_OPEN_DATE") <= F.col("month_end")) & (F.col("REL_CLOSE_DATE").isNull() | (F.col("REL_CLOSE_DATE") > F.col("month_end")))
    links = src.org_links.where("REL_IS_CURRENT = 1 and REL_TYPE_CODE = 'P'").where(F.col("REL_FROM_ORG_TYPE_CODE") == orgs.TRUST)
    edges = links.join(_months(src, months), valid).groupBy("RPStartDate", F.col("REL_TO_ORG_CODE").alias("predecessor")).agg(
        F.min("REL_FROM_ORG_CODE").alias("final_successor"), F.count_distinct("REL_FROM_ORG_CODE").alias("_n")
    ).where("_n = 1").drop("_n")
    stored = checkpoint_dir(src.spark) is not None
    current = edges.checkpoint() if stored else edges
    # Each round doubles the hops covered, so this many resolve any chain without a cycle.
    for _ in range(max(1, current.count().bit_length() + 1)):
        onward = current.select("RPStartDate", F.col("predecessor").alias("final_successor"), F.col("final_successor").alias("_next"))
        step = current.join(onward, ["RPStartDate", "final_successor"], "left").select(
            "RPStartDate", "predecessor", F.coalesce("_next", "final_successor").alias("final_successor"), F.col("_next").isNotNull().alias("_moved")
        )
        step = step.checkpoint() if stored else step
        current = step.drop("_moved")
        if step.where("_moved").isEmpty():
            return current
    raise orgs.CycleError("successor links form a cycle")


def places(src: Sources, months: Sequence[Period], providers: DataFrame) -> DataFrame:
    """``RPStartDate, provider, Org_Level, Org_Code``: where each of ``providers`` (``RPStartDate, provider``) counts in its month."""
    each = _months(src, months)
    end = F.col("month_end")

    def holds(opened: str, closed: str):
        return orgs.covers(opened, closed, end)

    units = src.org_units.join(each, holds("BUSINESS_START_DATE", "BUSINESS_END_DATE") & holds("ORG_OPEN_DATE", "ORG_CLOSE_DATE"))
    units = units.select("RPStartDate", "ORG_CODE", "ORG_TYPE_CODE").distinct()
    links = src.org_links.join(each, holds("REL_OPEN_DATE", "REL_CLOSE_DATE"))

    def up(child_type: str, parent_type: str, child: str, parent: str) -> DataFrame:
        pairs = links.where((F.col("REL_FROM_ORG_TYPE_CODE") == child_type) & (F.col("REL_TO_ORG_TYPE_CODE") == parent_type))
        pairs = pairs.select("RPStartDate", F.col("REL_FROM_ORG_CODE").alias(child), F.col("REL_TO_ORG_CODE").alias(parent)).distinct()
        valid = units.where(F.col("ORG_TYPE_CODE") == parent_type).select("RPStartDate", F.col("ORG_CODE").alias(parent))
        return pairs.join(valid, ["RPStartDate", parent], "left_semi")

    sites = units.where(F.col("ORG_TYPE_CODE") == orgs.SITE).select("RPStartDate", F.col("ORG_CODE").alias("site"))
    trusts = up(orgs.SITE, orgs.TRUST, "site", "provider").join(sites, ["RPStartDate", "site"], "left_semi").select("RPStartDate", "provider").distinct()
    systems = trusts.join(up(orgs.TRUST, orgs.SYSTEM, "provider", "system"), ["RPStartDate", "provider"])
    regions = systems.join(up(orgs.SYSTEM, orgs.REGION, "system", "region"), ["RPStartDate", "system"])

    peers = src.org_links.where((F.col("REL_TYPE_CODE") == orgs.PEER_GROUP) & (F.col("REL_FROM_ORG_TYPE_CODE") == orgs.TRUST))
    peers = peers.join(each, F.col("REL_OPEN_DATE") <= end).withColumn("_open", F.col("REL_CLOSE_DATE").isNull() | (F.col("REL_CLOSE_DATE") >= end))
    newest = Window.partitionBy("RPStartDate", "REL_FROM_ORG_CODE").orderBy(
        F.desc("_open"), F.when(~F.col("_open"), F.col("REL_CLOSE_DATE")).desc_nulls_first(), F.desc("REL_OPEN_DATE"), "REL_TO_ORG_CODE"
    )
    peers = peers.withColumn("_n", F.row_number().over(newest)).where("_n = 1").select("RPStartDate", F.col("REL_FROM_ORG_CODE").alias("provider"), "REL_TO_ORG_CODE")
    grouped = trusts.join(peers, ["RPStartDate", "provider"], "left").withColumn("group", F.coalesce("REL_TO_ORG_CODE", F.lit(orgs.UNKNOWN_PEER_GROUP)))

    parts = [(systems, SYSTEM_LEVEL, "system"), (regions, REGION_LEVEL, "region"), (grouped, PEER_LEVEL, "group")]
    above = reduce(DataFrame.union, [df.select("RPStartDate", "provider", F.lit(level), code) for df, level, code in parts])
    above = above.join(providers, ["RPStartDate", "provider"], "left_semi")
    own = providers.select("RPStartDate", "provider", F.lit(PROVIDER), "provider").union(
        providers.select("RPStartDate", "provider", F.lit(NATIONAL), F.lit(NATIONAL_CODE))
    )
    return above.union(own).toDF("RPStartDate", "provider", "Org_Level", "Org_Code").distinct()
