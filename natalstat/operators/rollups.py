"""Adding up providers' counts through a many-to-many bridge of organisations.

A trust may belong to two maternity systems. Its counts are added to both, while a region that
holds both systems, its peer group and the nation have it once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalstat.functions.periods import Period
from natalstat.operators import organisations as orgs
from natalstat.operators.publish import NATIONAL, NATIONAL_CODE, PEER_LEVEL, PROVIDER, REGION_LEVEL, SYSTEM_LEVEL
from natalstat.operators.sizing import broadcast_small
from natalstat.sources.tables import Sources

# Categories of the equity breakdowns, as they appear in indicator names.
ETHNIC_CATEGORIES = ("White", "BAME", "Other", "Missing_Unknown")
DEPRIVATION_CATEGORIES = ("01_Most_deprived", "02", "03", "04", "05", "06", "07", "08", "09", "10_Least_deprived", "Missing_Unknown")
EQUITY_CATEGORIES = [*(f"Ethnicity_{c}" for c in ETHNIC_CATEGORIES), *(f"IMD_{c}" for c in DEPRIVATION_CATEGORIES)]


def parents(src: Sources, rp: Period) -> DataFrame:
    """``provider, Org_Level, Org_Code``: every system, region and peer group that a provider counts in at the period end."""
    return src.once("parents", rp, lambda: _parents(src, rp))


def _parents(src: Sources, rp: Period) -> DataFrame:
    h = orgs.org_hierarchy(src.org_units, src.org_links, rp).where(F.col("trust_code").isNotNull())
    groups = orgs.peer_group_asof(src.org_units, src.org_links, rp)
    pairs = [
        h.select("trust_code", F.lit(SYSTEM_LEVEL), "system_code"),
        h.select("trust_code", F.lit(REGION_LEVEL), "region_code"),
        groups.join(h.select("trust_code").distinct(), "trust_code").select("trust_code", F.lit(PEER_LEVEL), F.coalesce("peer_group_code", "peer_group_name")),
    ]
    bridge = reduce(DataFrame.union, pairs).toDF("provider", "Org_Level", "Org_Code")
    return bridge.where(F.col("Org_Code").isNotNull()).distinct()


def add_up(counts: DataFrame, bridge: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Sums of provider ``counts`` (``Org_Code``, ``keys``, ``values``) for the nation and every parent in ``bridge``."""
    own = counts.select(F.col("Org_Code").alias("provider"), *keys, *values)
    placed = own.join(broadcast_small(bridge), "provider").drop("provider").unionByName(
        own.drop("provider").withColumn("Org_Level", F.lit(NATIONAL)).withColumn("Org_Code", F.lit(NATIONAL_CODE))
    )
    return placed.groupBy("Org_Level", "Org_Code", *keys).agg(*[F.sum(c).alias(c) for c in values])


def equity_counts(rows: DataFrame, bridge: DataFrame, passing: DataFrame, unit: Sequence[str]) -> DataFrame:
    """Counts by ethnic group and by deprivation decile at every level, with a zero row for every empty category.

    ``rows`` has ``Indicator``, ``merged_provider``, the unit's columns, ``ethnic_group``, ``deprivation`` and whether the
    unit is in the numerator (``yes``). Both breakdowns come from one aggregation with two grouping sets. Parents and the
    nation add up the providers in ``passing`` (``Org_Code``, ``Indicator``). ``Indicator`` gets the category appended.
    """
    labels = ["ethnic_group", "deprivation"]
    units = rows.groupBy("Indicator", "merged_provider", *labels, *unit).agg(F.max("yes").alias("yes"))
    keys = ["Indicator", "merged_provider"]
    category = F.when(F.grouping("ethnic_group") == 0, F.concat(F.lit("Ethnicity_"), "ethnic_group")).otherwise(F.concat(F.lit("IMD_"), "deprivation"))
    counted = units.groupingSets([[*map(F.col, keys), F.col(label)] for label in labels], *keys, *labels).agg(
        category.alias("category"), F.count_if("yes").alias("numerator"), F.count("*").alias("denominator")
    ).select(F.col("merged_provider").alias("Org_Code"), "Indicator", "category", "numerator", "denominator")
    values = ["numerator", "denominator"]
    rolled = add_up(counted.join(passing, ["Org_Code", "Indicator"], "left_semi"), bridge, ["Indicator", "category"], values)
    found = counted.withColumn("Org_Level", F.lit(PROVIDER)).unionByName(rolled)

    providers = rows.select(F.col("merged_provider").alias("provider")).distinct()
    places = reduce(DataFrame.union, [
        providers.select(F.lit(PROVIDER), "provider"),
        bridge.join(providers, "provider", "left_semi").select("Org_Level", "Org_Code"),
        providers.select(F.lit(NATIONAL), F.lit(NATIONAL_CODE)),
    ]).toDF("Org_Level", "Org_Code").distinct()
    every = places.join(broadcast_small(rows.select("Indicator").distinct()), F.lit(True)).withColumn(
        "category", F.explode(F.array(*map(F.lit, EQUITY_CATEGORIES)))
    )
    return every.join(found, ["Org_Level", "Org_Code", "Indicator", "category"], "left").select(
        "Org_Level", "Org_Code", F.concat_ws("_", "Indicator", "category").alias("Indicator"), F.col("Indicator").alias("measure"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in values],
    )
