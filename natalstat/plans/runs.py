"""Monthly runs and their stores: provisional and final passes, backfills, run log and the measures file.

Results go to stores under the store folder (the ``spark.natalstat.storeDir`` setting, or a
folder inside the cluster's shared checkpoint folder). A month's slice is replaced as a whole once
it is written, so a failed run leaves the month as it was; the run log is append-only and a run
without an end time is a run that did not finish.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalstat.functions.periods import Period, resolve_period
from natalstat.operators import organisations as orgs
from natalstat.operators.publish import NATIONAL, PEER_LEVEL, PROVIDER, REGION_LEVEL, SYSTEM_LEVEL
from natalstat.operators.sizing import broadcast_small
from natalstat.plans import births, continuity, cqim, measures, readings
from natalstat.sources import stores
from natalstat.sources.tables import Sources

MEASURE_FILE_COLUMNS = [
    "Org_Code", "Org_Name", "Org_Level", "RPStartDate", "RPEndDate", "IndicatorFamily", "Indicator", "Currency", "Value",
]
# The name under which national figures appear.
ALL_SUBMITTERS = "All Submitters"
# Level order of the measures file.
MEASURE_LEVEL_ORDER = [NATIONAL, SYSTEM_LEVEL, PEER_LEVEL, REGION_LEVEL, PROVIDER]


def _long(df: DataFrame, family: str) -> DataFrame:
    """Numerator, Denominator, Rate and, where given, Result rows of a measure frame with rounded counts.

    Families that mark rates ('Low DQ', 'DNS') have them in ``rate_text``, which is published instead of the number.
    """
    shown = F.coalesce(F.col("rate").cast("string"), F.lit("0"))
    if "rate_text" in df.columns:
        shown = F.coalesce("rate_text", shown)
    pairs = {"Numerator": F.col("numerator_rounded").cast("string"), "Denominator": F.col("denominator_rounded").cast("string"), "Rate": shown}
    if "Result" in df.columns:
        pairs["Result"] = F.col("Result")
    values = F.array(*[F.struct(F.lit(name).alias("Currency"), value.alias("Value")) for name, value in pairs.items()])
    rows = df.select(F.lit(family).alias("IndicatorFamily"), "Indicator", "Org_Level", "Org_Code", F.explode(values).alias("_v"))
    return rows.select("IndicatorFamily", "Indicator", "Org_Level", "Org_Code", "_v.Currency", "_v.Value").where(F.col("Value").isNotNull())


def _clinical_rows(src: Sources, rp: Period) -> DataFrame:
    return cqim.publication_rows(cqim.Facts(src, rp))


# The measure families of the file: name (none if the rows are long already) and the job that counts them.
FAMILIES = [
    ("NMPA_Birth_Modes", births.birth_modes_frame),
    ("SBL", births.sbl_preterm_births_frame),
    ("SBL", readings.sbl_co_at_booking_frame),
    ("SBL", readings.sbl_co_at_36_weeks_frame),
    ("Spontaneous_Cephalic", measures.spontaneous_cephalic_frame),
    ("Induction_Of_Labour", measures.induction_frame),
    ("Birth_Settings", measures.birth_settings_frame),
    ("Birth_Transfers", measures.birth_transfers_frame),
    ("SBL", measures.small_fetus_frame),
    ("SBL", measures.reduced_movement_frame),
    ("Aspirin", measures.aspirin_frame),
    ("Safeguarding", measures.safeguarding_frame),
    ("Family_Nurse", measures.family_nurse_frame),
    ("Smokefree_Pregnancy", measures.smokefree_frame),
    ("BMI", measures.bmi_completeness_frame),
    ("BMI", measures.bmi_distribution_frame),
    (None, lambda src, rp: continuity.continuity_frame(src, rp).withColumn("IndicatorFamily", F.lit("CoC"))),
    (None, lambda src, rp: continuity.care_plan_frame(src, rp).withColumn("IndicatorFamily", F.lit("PCP"))),
    (None, _clinical_rows),
]


# Most families counted at the same time: much of a family's time is spent on planning and on small tasks.
# Each needs up to this much of the driver's memory for its plans and broadcasts.
FAMILIES_AT_ONCE = 4
FAMILY_BYTES = 1 << 30


def _families_at_once(spark: SparkSession) -> int:
    memory = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return max(1, min(FAMILIES_AT_ONCE, memory // FAMILY_BYTES))


def month_measures(src: Sources, rp: Period) -> DataFrame:
    """Every measure family's long rows for one month (without the period and status columns).

    A family's rows are written as soon as they are counted: they are few, while the plans and broadcasts of all
    families together would not fit in the driver's memory.
    """
    folder = stores.new_folder(src.spark, "families")

    def write(number: int) -> None:
        family, job = FAMILIES[number]
        rows = job(src, rp)
        rows = _long(rows, family) if family else rows.select("IndicatorFamily", "Indicator", "Org_Level", "Org_Code", "Currency", "Value")
        rows.coalesce(1).write.parquet(f"{folder}/part={number}")

    # The longest family stands last in the file's list and starts first.
    with ThreadPoolExecutor(_families_at_once(src.spark)) as pool:
        # Each family gets local properties of its own; Spark keeps the number of the running query there.
        jobs = [inheritable_thread_target(src.spark)(write) for _ in FAMILIES]
        list(pool.map(lambda job, number: job(number), jobs, reversed(range(len(FAMILIES)))))
    return src.spark.read.parquet(folder).drop("part")


def measures_file_frame(src: Sources, rp: Period) -> DataFrame:
    """The nine-column measures file of a month, in publication order."""
    level_rank = F.create_map(*[x for i, n in enumerate(MEASURE_LEVEL_ORDER) for x in (F.lit(n), F.lit(i))])
    names = orgs.org_names(src.org_units, src.org_units.select(F.col("ORG_CODE").alias("Org_Code")), rp, "Org_Code").withColumnRenamed("org_name", "_name")
    rows = month_measures(src, rp).join(broadcast_small(names), "Org_Code", "left").select(
        "*", F.when(F.col("Org_Level") == NATIONAL, ALL_SUBMITTERS).otherwise(F.coalesce("_name", F.lit("Unknown"))).alias("Org_Name"),
        F.lit(rp.start).alias("RPStartDate"), F.lit(rp.end).alias("RPEndDate"),
    )
    return rows.select(*MEASURE_FILE_COLUMNS).orderBy(
        F.coalesce(level_rank[F.col("Org_Level")], F.lit(99)), F.col("Org_Code").asc_nulls_last(), F.lower("IndicatorFamily"), "Indicator", "Currency"
    )


def _status(spark: SparkSession, source_dir: str, rp: Period) -> str:
    """Provisional for the newest submitted month, final for earlier ones; a later month is an error."""
    from natalstat.functions.periods import latest_period

    newest = latest_period(spark, source_dir)
    if rp > newest:
        raise ValueError(f"{rp} is after the newest submitted month {newest}")
    return "Provisional" if rp == newest else "Final"


def run_month(spark: SparkSession, source_dir: str, rp: Period, store: str, status: str | None = None, src: Sources | None = None) -> DataFrame:
    """Compute one month's measures file, replace its stored slice, and return the stored slice."""
    src = src or Sources(spark, source_dir)
    status = status or _status(spark, source_dir, rp)
    path = os.path.join(store, "measures")
    stores.period_overwrite(measures_file_frame(src, rp).withColumn("Status", F.lit(status)), path, rp)
    return stores.read_periods(spark, path, rp)


def provisional_and_final(spark: SparkSession, source_dir: str, rp=None, store: str | None = None) -> DataFrame:
    """Compute month M as provisional and recompute M-1 as final, replacing both stored slices, and log the run."""
    rp = resolve_period(spark, source_dir, rp)
    store = store or stores.store_root(spark)
    log = os.path.join(store, "run_log")
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    try:
        src = Sources(spark, source_dir, serves=(rp.shift(-1), rp))
        run_month(spark, source_dir, rp.shift(-1), store, "Final", src)
        run_month(spark, source_dir, rp, store, _status(spark, source_dir, rp), src)
    except Exception:
        stores.append_run(spark, log, rp, "failed", start, None)
        raise
    stores.append_run(spark, log, rp, "success", start, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    return stores.read_periods(spark, os.path.join(store, "measures"), rp.shift(-1), rp)


def provisional_and_final_run(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """The monthly entry point, storing under the session's store folder."""
    return provisional_and_final(spark, source_dir, rp)


def latest_success(spark: SparkSession, log_path: str, recent: int = 5) -> DataFrame:
    """The latest reporting month whose run finished, and the ``recent`` most recent runs."""
    log = stores.read_run_log(spark, log_path)
    best = log.agg(F.max(F.when(F.col("run_end").isNotNull(), F.col("month_id"))).alias("latest_success_month_id"))
    recent_runs = log.orderBy(F.col("run_start").desc()).limit(recent)
    return recent_runs.crossJoin(broadcast_small(best)).select(
        "latest_success_month_id", "run_id", "RPStartDate", "month_id", "status", "run_start", "run_end"
    )


def run_log_latest_success(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """Run the month's BMI completeness measure, log the run, and report the latest successful month and recent runs."""
    rp = resolve_period(spark, source_dir, rp)
    store = stores.store_root(spark)
    log = os.path.join(store, "run_log")
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    try:
        out = measures.bmi_completeness_frame(Sources(spark, source_dir), rp)
        stores.period_overwrite(out, os.path.join(store, "bmi_completeness"), rp)
        end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        stores.append_run(spark, log, rp, "success", start, end)
    except Exception:
        stores.append_run(spark, log, rp, "failed", start, None)
        raise
    return latest_success(spark, log)


def bmi_backfill(spark: SparkSession, source_dir: str, months: list[Period], store: str) -> DataFrame:
    """Recompute BMI completeness and distribution for all ``months`` in one plan, then replace each month's stored slice."""
    path = os.path.join(store, "bmi_series")
    rows = measures.bmi_series(Sources(spark, source_dir), months).checkpoint()
    for rp in months:
        stores.period_overwrite(rows.where(F.col("RPStartDate") == F.lit(rp.start)).coalesce(1), path, rp)
    return stores.read_periods(spark, path, *months)


def bmi_backfill_series(spark: SparkSession, source_dir: str, rp=None, months: int = 6) -> DataFrame:
    """Backfill the BMI measures for the ``months`` months up to the reporting month."""
    rp = resolve_period(spark, source_dir, rp)
    return bmi_backfill(spark, source_dir, [rp.shift(-k) for k in range(months - 1, -1, -1)], stores.store_root(spark))


def measures_file_extract(spark: SparkSession, source_dir: str, rp=None, folder: str | None = None) -> DataFrame:
    """Write the month's measures file as an ordered CSV named by month and status; return its rows."""
    rp = resolve_period(spark, source_dir, rp)
    status = _status(spark, source_dir, rp)
    folder = folder or os.path.join(stores.store_root(spark), "extracts")
    frame = measures_file_frame(Sources(spark, source_dir), rp)
    path = stores.csv_export(frame, folder, "measures", rp, status)
    return spark.read.option("header", True).schema(
        "Org_Code string, Org_Name string, Org_Level string, RPStartDate date, RPEndDate date, IndicatorFamily string, "
        "Indicator string, Currency string, Value string"
    ).csv(path)
