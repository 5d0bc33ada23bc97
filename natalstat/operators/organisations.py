"""Organisation reference data: validity, hierarchy, peer groups, mergers and names.

The organisation tables are reference data of fixed size (hundreds of rows) that do
not grow with the record tables, so every join of them onto records is a broadcast
join. Nothing here collects to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natalstat.functions.periods import Period
from natalstat.operators.sizing import broadcast_small

SITE, TRUST, SYSTEM, REGION, PEER_GROUP = "TS", "TR", "ST", "CE", "MB"
UNKNOWN_PEER_GROUP = "Group 6. Unknown"


def _d(value) -> Column:
    return F.lit(value)


def covers(lo: str, hi: str, day, inclusive_end: bool = True) -> Column:
    """``lo <= day`` and ``hi`` null or after ``day`` (inclusive or strict)."""
    upper = F.col(hi) >= _d(day) if inclusive_end else F.col(hi) > _d(day)
    return (F.col(lo) <= _d(day)) & (F.col(hi).isNull() | upper)


def clean_name(c) -> Column:
    """Names as published: surrounding white space trimmed, upper case."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def valid_units(org_units: DataFrame, day) -> DataFrame:
    """Organisation rows whose business and open ranges both cover ``day``."""
    return org_units.where(
        covers("BUSINESS_START_DATE", "BUSINESS_END_DATE", day)
        & covers("ORG_OPEN_DATE", "ORG_CLOSE_DATE", day)
    )


def valid_links(org_links: DataFrame, day) -> DataFrame:
    return org_links.where(covers("REL_OPEN_DATE", "REL_CLOSE_DATE", day))


def merger_edges(org_links: DataFrame, rp: Period, current_only: bool = False) -> DataFrame:
    """Successor links open at the period end: ``predecessor -> successor``.

    Type ``P`` links have the successor in ``REL_FROM_ORG_CODE``. A link applies when
    it opened before the period end and closes on or after it (or never closes).
    ``current_only`` also requires ``REL_IS_CURRENT = 1``.
    """
    end = rp.end
    cond = (
        (F.col("REL_TYPE_CODE") == "P")
        & (F.col("REL_OPEN_DATE") < _d(end))
        & (F.col("REL_CLOSE_DATE").isNull() | (F.col("REL_CLOSE_DATE") >= _d(end)))
    )
    if current_only:
        cond = cond & (F.col("REL_IS_CURRENT") == 1)
    return (
        org_links.where(cond)
        .select(F.col("REL_TO_ORG_CODE").alias("predecessor"), F.col("REL_FROM_ORG_CODE").alias("successor"))
        .distinct()
    )


def merger_links_by_month(org_links: DataFrame) -> DataFrame:
    """All successor links with the dates between which they hold: ``predecessor, successor, opened, closed``."""
    return org_links.where(F.col("REL_TYPE_CODE") == "P").select(
        F.col("REL_TO_ORG_CODE").alias("predecessor"),
        F.col("REL_FROM_ORG_CODE").alias("successor"),
        F.col("REL_OPEN_DATE").alias("opened"),
        F.col("REL_CLOSE_DATE").alias("closed"),
    )


def merged_provider_map(org_links: DataFrame, providers: DataFrame, rp: Period, column: str = "OrgCodeProvider") -> DataFrame:
    """Add ``merged_provider`` to rows of ``providers`` by one-hop merger remap."""
    edges = merger_edges(org_links, rp)
    joined = providers.join(broadcast_small(edges), F.col(column) == F.col("predecessor"), "left")
    return joined.withColumn("merged_provider", F.coalesce("successor", column)).drop("predecessor", "successor")


def org_hierarchy(org_units: DataFrame, org_links: DataFrame, rp: Period) -> DataFrame:
    """Site -> trust -> system -> region valid at the period end, one row per site link.

    A trust appears only through a valid site. Parents that are missing or not valid
    give null codes and names. Repeated links count once.
    """
    end = rp.end
    units = valid_units(org_units, end).select("ORG_CODE", "ORG_TYPE_CODE", clean_name("NAME").alias("NAME"))
    links = valid_links(org_links, end).select(
        "REL_FROM_ORG_CODE", "REL_TO_ORG_CODE", "REL_FROM_ORG_TYPE_CODE", "REL_TO_ORG_TYPE_CODE"
    )

    def level(code_type: str, prefix: str) -> DataFrame:
        return units.where(F.col("ORG_TYPE_CODE") == code_type).select(
            F.col("ORG_CODE").alias(f"{prefix}_code"), F.col("NAME").alias(f"{prefix}_name")
        )

    def edge(child_type: str, parent_type: str, child: str, parent: str) -> DataFrame:
        return (
            links.where((F.col("REL_FROM_ORG_TYPE_CODE") == child_type) & (F.col("REL_TO_ORG_TYPE_CODE") == parent_type))
            .select(F.col("REL_FROM_ORG_CODE").alias(child), F.col("REL_TO_ORG_CODE").alias(parent))
            .distinct()
        )

    sites = level(SITE, "site").select("site_code").distinct()
    site_links = edge(SITE, TRUST, "site_code", "link_trust").join(sites, "site_code")
    trusts = level(TRUST, "trust")
    site_trust = site_links.join(trusts, site_links.link_trust == trusts.trust_code, "left").drop("link_trust")
    systems = level(SYSTEM, "system")
    trust_system = edge(TRUST, SYSTEM, "trust_code", "link_system")
    with_system = site_trust.join(trust_system, "trust_code", "left")
    with_system = with_system.join(systems, with_system.link_system == systems.system_code, "left").drop("link_system")
    regions = level(REGION, "region")
    system_region = edge(SYSTEM, REGION, "system_code", "link_region")
    out = with_system.join(system_region, "system_code", "left")
    out = out.join(regions, out.link_region == regions.region_code, "left").drop("link_region")
    return out.select(
        "site_code", "trust_code", "trust_name", "system_code", "system_name", "region_code", "region_name"
    ).distinct()


def hierarchy_duplicate_check(org_units: DataFrame, org_links: DataFrame, rp: Period) -> DataFrame:
    """Trusts with more than one (trust, system, region) combination at the period end."""
    h = org_hierarchy(org_units, org_links, rp).where(F.col("trust_code").isNotNull())
    return (
        h.select("trust_code", "system_code", "region_code")
        .distinct()
        .groupBy("trust_code")
        .agg(F.count(F.lit(1)).alias("combinations"))
        .where(F.col("combinations") > 1)
    )


def peer_group_asof(org_units: DataFrame, org_links: DataFrame, rp: Period) -> DataFrame:
    """Peer group of each open trust at the period end, defaulting to the unknown group."""
    end = rp.end
    trusts = (
        org_units.where((F.col("ORG_TYPE_CODE") == TRUST) & covers("ORG_OPEN_DATE", "ORG_CLOSE_DATE", end))
        .select(F.col("ORG_CODE").alias("trust_code"))
        .distinct()
    )
    assignments = org_links.where(
        (F.col("REL_TYPE_CODE") == PEER_GROUP)
        & (F.col("REL_FROM_ORG_TYPE_CODE") == TRUST)
        & (F.col("REL_OPEN_DATE") <= _d(end))
    ).select(
        F.col("REL_FROM_ORG_CODE").alias("trust_code"),
        F.col("REL_TO_ORG_CODE").alias("peer_group_code"),
        F.col("REL_OPEN_DATE"),
        F.col("REL_CLOSE_DATE"),
        (F.col("REL_CLOSE_DATE").isNull() | (F.col("REL_CLOSE_DATE") >= _d(end))).alias("is_open"),
    )
    w = Window.partitionBy("trust_code").orderBy(
        F.col("is_open").desc(),
        F.when(~F.col("is_open"), F.col("REL_CLOSE_DATE")).desc_nulls_first(),
        F.col("REL_OPEN_DATE").desc(),
        F.col("peer_group_code").asc(),
    )
    chosen = assignments.withColumn("_n", F.row_number().over(w)).where("_n = 1").select("trust_code", "peer_group_code")
    names = (
        org_units.where(F.col("ORG_TYPE_CODE") == PEER_GROUP)
        .withColumn(
            "_n",
            F.row_number().over(
                Window.partitionBy("ORG_CODE").orderBy(
                    covers("BUSINESS_START_DATE", "BUSINESS_END_DATE", end).desc(),
                    F.col("BUSINESS_START_DATE").desc(),
                    F.col("NAME"),
                )
            ),
        )
        .where("_n = 1")
        .select(F.col("ORG_CODE").alias("peer_group_code"), F.col("NAME").alias("peer_group_name"))
    )
    out = trusts.join(chosen, "trust_code", "left").join(names, "peer_group_code", "left")
    return out.select(
        "trust_code",
        "peer_group_code",
        F.when(F.col("peer_group_code").isNull(), F.lit(UNKNOWN_PEER_GROUP))
        .otherwise(F.col("peer_group_name"))
        .alias("peer_group_name"),
    )


class CycleError(RuntimeError):
    """Raised when successor links form a cycle."""


def successor_edges(org_links: DataFrame, rp: Period) -> DataFrame:
    """Current trust successor links at the period end, predecessors with one successor only."""
    end = rp.end
    edges = (
        org_links.where(
            (F.col("REL_IS_CURRENT") == 1)
            & (F.col("REL_TYPE_CODE") == "P")
            & (F.col("REL_FROM_ORG_TYPE_CODE") == TRUST)
            & (F.col("REL_OPEN_DATE") <= _d(end))
            & (F.col("REL_CLOSE_DATE").isNull() | (F.col("REL_CLOSE_DATE") > _d(end)))
        )
        .select(F.col("REL_TO_ORG_CODE").alias("predecessor"), F.col("REL_FROM_ORG_CODE").alias("successor"))
        .distinct()
    )
    single = edges.groupBy("predecessor").agg(F.count(F.lit(1)).alias("_n")).where("_n = 1").select("predecessor")
    return edges.join(single, "predecessor")


def successor_closure(spark: SparkSession, org_links: DataFrame, rp: Period) -> DataFrame:
    """Map each predecessor to the end of its successor chain by pointer doubling.

    Each round replaces a pointer to another predecessor by that predecessor's pointer,
    so chains of length n resolve in about log2(n) rounds. The edge table is reference
    data, and each round's result is checkpointed to the session's checkpoint folder
    when one is configured, so lineage does not grow. A cycle never resolves and
    raises :class:`CycleError`.
    """
    from natalstat.session import checkpoint_dir

    can_checkpoint = checkpoint_dir(spark) is not None
    edges = successor_edges(org_links, rp)
    current = edges.select("predecessor", F.col("successor").alias("target"))
    preds = edges.select(F.col("predecessor").alias("_p"))
    if can_checkpoint:
        current = current.checkpoint(eager=True)
    # A chain without a cycle has fewer hops than there are predecessors, and each
    # round doubles the hops covered, so this many rounds resolve every chain.
    rounds = max(1, current.count().bit_length() + 1)
    for _ in range(rounds):
        step = current.alias("a").join(
            current.alias("b"), F.col("a.target") == F.col("b.predecessor"), "left"
        ).select(
            F.col("a.predecessor").alias("predecessor"),
            F.coalesce(F.col("b.target"), F.col("a.target")).alias("target"),
        )
        if can_checkpoint:
            step = step.checkpoint(eager=True)
        unresolved = step.join(broadcast_small(preds), step.target == preds._p, "left_semi")
        if unresolved.limit(1).count() == 0:
            return step.select("predecessor", F.col("target").alias("final_successor"))
        self_loop = step.where(F.col("predecessor") == F.col("target"))
        if self_loop.limit(1).count() > 0:
            raise CycleError("successor links form a cycle")
        current = step
    raise CycleError("successor chains did not resolve; the links form a cycle")


def org_names(org_units: DataFrame, codes: DataFrame, rp: Period, code_col: str = "org_code") -> DataFrame:
    """Display name per code: the name valid at the period end, else the latest, else 'Unknown'."""
    end = rp.end
    ranked = org_units.select(
        F.col("ORG_CODE").alias(code_col),
        clean_name("NAME").alias("_name"),
        covers("BUSINESS_START_DATE", "BUSINESS_END_DATE", end).alias("_valid"),
        "BUSINESS_START_DATE",
    )
    w = Window.partitionBy(code_col).orderBy(
        F.col("_valid").desc(), F.col("BUSINESS_START_DATE").desc(), F.col("_name")
    )
    best = ranked.withColumn("_n", F.row_number().over(w)).where("_n = 1").select(code_col, "_name")
    return (
        codes.select(code_col)
        .distinct()
        .join(broadcast_small(best), code_col, "left")
        .select(code_col, F.coalesce("_name", F.lit("Unknown")).alias("org_name"))
    )


def trust_geography(org_units: DataFrame, org_links: DataFrame, rp: Period) -> DataFrame:
    """Systems, regions and peer group of every trust at the period end, one row for each system it belongs to.

    For counts of distinct units: a unit counts in each of its trust's systems and once elsewhere. To add up
    provider counts, use :mod:`natalstat.operators.rollups`.
    """
    h = org_hierarchy(org_units, org_links, rp).where(F.col("trust_code").isNotNull())
    places = h.select("trust_code", "trust_name", "system_code", "system_name", "region_code", "region_name").distinct()
    return places.join(peer_group_asof(org_units, org_links, rp), "trust_code", "left")
