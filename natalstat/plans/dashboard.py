"""Dashboard views over the clinical rates: monthly series, running rates, peer statistics, status, wide form.

The monthly series holds the twelve clinical rates of every reporting month, counted in
one pass (see :mod:`natalstat.plans.series`). Running rates are an expanding window over
it; peer statistics use exact percentiles over providers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natalstat.functions.periods import Period, resolve_period
from natalstat.functions.rounding import rate, round5
from natalstat.operators import organisations as orgs
from natalstat.operators.sizing import broadcast_small
from natalstat.plans import cqim
from natalstat.plans.series import rate_series
from natalstat.sources.tables import Sources

# First month of the series unless the caller names another.
SERIES_START = "2022-04-01"


def running_rate_frame(src: Sources, rp: Period, since: Period) -> DataFrame:
    """100 x summed numerators over summed denominators per provider and indicator, expanding from ``since``."""
    series = rate_series(src, since, rp)
    w = Window.partitionBy("Org_Code", "Indicator").orderBy("RPStartDate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return series.select(
        "RPStartDate", "Org_Code", "Indicator", "numerator", "denominator",
        F.sum("numerator").over(w).alias("running_numerator"),
        F.sum("denominator").over(w).alias("running_denominator"),
    ).withColumn("running_rate", rate("running_numerator", "running_denominator", 100, 1))


def peer_statistics_frame(src: Sources, rp: Period, since: Period) -> DataFrame:
    """Per indicator and month, nationally and per peer group: pooled rate, sums and numerator statistics.

    Min and max are over all providers' numerators; mean, median and quartiles over
    positive numerators only, -1 when none is positive; 'k of n' counts providers
    with a positive denominator among those that submitted.
    """
    series = rate_series(src, since, rp)
    peers = orgs.peer_group_asof(src.org_units, src.org_links, rp).select(
        F.col("trust_code").alias("Org_Code"), F.coalesce("peer_group_code", "peer_group_name").alias("peer_group")
    )
    rows = series.join(broadcast_small(peers), "Org_Code", "left")
    lv = F.explode(F.array(
        F.struct(F.lit("National").alias("Group_Level"), F.lit("ALL").alias("Group_Code")),
        F.struct(F.lit("MBRRACE Grouping").alias("Group_Level"), F.coalesce("peer_group", F.lit("Unknown")).alias("Group_Code")),
    ))
    expanded = rows.select("RPStartDate", "Indicator", "numerator", "denominator", lv.alias("_g")).select(
        "RPStartDate", "Indicator", "numerator", "denominator", "_g.*"
    )
    pos = F.when(F.col("numerator") > 0, F.col("numerator"))
    agg = expanded.groupBy("RPStartDate", "Indicator", "Group_Level", "Group_Code").agg(
        F.sum("numerator").alias("sum_numerator"),
        F.sum("denominator").alias("sum_denominator"),
        F.min("numerator").alias("min_numerator"),
        F.max("numerator").alias("max_numerator"),
        F.avg(pos).alias("mean_positive"),
        F.percentile(pos, F.lit(0.5)).alias("median_positive"),
        F.percentile(pos, F.lit(0.25)).alias("q1_positive"),
        F.percentile(pos, F.lit(0.75)).alias("q3_positive"),
        F.count_if(F.col("denominator") > 0).alias("_k"),
        F.count(F.lit(1)).alias("_n"),
    )
    fill = [F.coalesce(F.col(c), F.lit(-1.0)).alias(c) for c in ("mean_positive", "median_positive", "q1_positive", "q3_positive")]
    return agg.select(
        "RPStartDate", "Indicator", "Group_Level", "Group_Code", "sum_numerator", "sum_denominator",
        rate("sum_numerator", "sum_denominator", 100, 1).alias("pooled_rate"), "min_numerator", "max_numerator", *fill,
        F.concat_ws(" of ", F.col("_k").cast("string"), F.col("_n").cast("string")).alias("submitted"),
    )


def dashboard_status_frame(facts: "cqim.Facts") -> DataFrame:
    """Per provider and clinical rate: the lowest prerequisite DQ rate, or a status marker.

    -2 when the provider did not submit (no counts), -3 when a prerequisite failed,
    -1 when the numerator is 1-7 (counts masked), otherwise the lowest rounded rate
    among the rate's DQ measures.
    """
    dq = facts.dq()
    rates = cqim.rate_specs()
    raw = cqim._count_specs(facts, [r.spec for r in rates])
    pairs = F.explode(F.array(*[F.struct(F.lit(r.spec.name).alias("Indicator"), F.lit(m).alias("_dq")) for r in rates for m in r.prerequisites]))
    providers = dq.select("Org_Code").distinct()
    need = providers.select("Org_Code", pairs.alias("_p")).select("Org_Code", "_p.Indicator", "_p._dq")
    lowest = need.join(dq.select("Org_Code", F.col("Indicator").alias("_dq"), "rate", "Rounded_Result"), ["Org_Code", "_dq"], "left").groupBy(
        "Org_Code", "Indicator"
    ).agg(F.min("rate").alias("lowest_dq_rate"), F.max((F.col("Rounded_Result") == "Fail").cast("int")).alias("_failed"))
    counts = raw.select(F.col("merged_provider").alias("Org_Code"), "Indicator", "numerator", "denominator")
    out = lowest.join(counts, ["Org_Code", "Indicator"], "left")
    n, d = F.coalesce("numerator", F.lit(0)), F.coalesce("denominator", F.lit(0))
    status = (
        F.when((n == 0) & (d == 0), F.lit(-2.0))
        .when(F.col("_failed") == 1, F.lit(-3.0))
        .when(n.between(1, 7), F.lit(-1.0))
        .otherwise(F.col("lowest_dq_rate"))
    )
    masked = F.col("status") < 0
    return out.withColumn("status", status).select(
        "Org_Code", "Indicator", "status",
        F.when(masked, F.lit(None)).otherwise(round5(n)).alias("numerator"),
        F.when(masked, F.lit(None)).otherwise(round5(d)).alias("denominator"),
        "lowest_dq_rate",
    )


def measures_wide_frame(facts: "cqim.Facts") -> DataFrame:
    """Four columns per clinical rate (numerator, denominator, rate, result), one row per organisation and month."""
    long = cqim.rate_rows(facts, cqim.rate_specs(), facts.dq())
    names = [r.spec.name for r in cqim.rate_specs()]
    # A rate is per cent or per thousand, never both, so one column holds either.
    kind = F.when(F.col("Currency").startswith("Rate"), "Rate").otherwise(F.col("Currency"))
    keyed = long.withColumn("_key", F.concat_ws("_", "Indicator", kind))
    keys = [f"{n}_{c}" for n in names for c in ("Numerator", "Denominator", "Rate", "Result")]
    wide = keyed.groupBy("Org_Level", "Org_Code").pivot("_key", keys).agg(F.first("Value"))
    keep = [c for c in wide.columns if c in ("Org_Level", "Org_Code") or c in keys]
    return wide.select(F.lit(facts.rp.start).alias("RPStartDate"), *keep)


def _since(rp: Period, since) -> Period:
    return Period.of(since if since is not None else SERIES_START)


def running_rate_since(spark: SparkSession, source_dir: str, rp=None, since=None) -> DataFrame:
    """Expanding rate per provider and indicator from a start month (default: April 2022)."""
    rp = resolve_period(spark, source_dir, rp)
    return running_rate_frame(Sources(spark, source_dir), rp, _since(rp, since))


def peer_group_statistics(spark: SparkSession, source_dir: str, rp=None, since=None) -> DataFrame:
    """National and peer-group statistics of the monthly rates, per indicator and month."""
    rp = resolve_period(spark, source_dir, rp)
    return peer_statistics_frame(Sources(spark, source_dir), rp, _since(rp, since))


def dashboard_status(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """Dashboard status per provider and clinical rate."""
    return dashboard_status_frame(cqim.Facts(Sources(spark, source_dir), resolve_period(spark, source_dir, rp)))


def measures_wide(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """The clinical rates in wide form."""
    return measures_wide_frame(cqim.Facts(Sources(spark, source_dir), resolve_period(spark, source_dir, rp)))
