"""Stores the monthly jobs write: versioned month slices, series, run log, CSV files.

A month's slice is written to a folder of its own and then published by one row in the store's
manifest, which readers follow. Until that row is there, readers see the month as it was, so a run
that fails or loses its executors midway changes nothing. Earlier versions stay in place.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from natalstat.functions.periods import Period
from natalstat.session import checkpoint_dir

STORE_CONF = "spark.natalstat.storeDir"
PERIOD_COLUMN = "RPStartDate"


def store_root(spark: SparkSession) -> str:
    """Folder under which the jobs keep their stores.

    Taken from ``spark.natalstat.storeDir``; otherwise a folder inside the shared
    checkpoint folder the cluster names. Raises when neither is set.
    """
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if not ckpt:
        raise RuntimeError(f"set {STORE_CONF} or spark.checkpoint.dir to a shared folder for the stores")
    return os.path.join(ckpt, "natalstat-store")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the store root that no other run uses."""
    return f"{store_root(spark)}/{name}-{uuid.uuid4().hex}"


def declare_columns(df: DataFrame, path: str, partition_col: str = PERIOD_COLUMN) -> None:
    """Make the columns of ``df`` known to a month-partitioned store, by a file without rows."""
    df.limit(0).drop(partition_col).write.mode("append").parquet(f"{path}/{partition_col}=__HIVE_DEFAULT_PARTITION__")


def read_series(spark: SparkSession, path: str) -> DataFrame:
    """All months of a store; a column that a month was stored without is null there."""
    return spark.read.option("mergeSchema", True).parquet(path)


def add_column(spark: SparkSession, path: str, name: str, kind: str) -> None:
    """Add a column to a month-partitioned store unless it has it. Stored months are left as they are."""
    stored = read_series(spark, path)
    if name not in stored.columns:
        declare_columns(stored.withColumn(name, F.lit(None).cast(kind)), path)


def store_months(df: DataFrame, path: str, partition_col: str = PERIOD_COLUMN) -> None:
    """Store every month that ``df`` holds, replacing those months and no others."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)


MANIFEST_SCHEMA = "RPStartDate date, written timestamp, folder string"


def period_overwrite(df: DataFrame, path: str, rp: Period) -> None:
    """Replace one month of a store by ``df``; an empty result leaves the month empty."""
    written = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    folder = f"slices/{rp.start.isoformat()}/{written:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    df.withColumn(PERIOD_COLUMN, F.lit(rp.start)).write.parquet(f"{path.rstrip('/')}/{folder}")
    entry = df.sparkSession.createDataFrame([(rp.start, written, folder)], MANIFEST_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/manifest")


def read_periods(spark: SparkSession, path: str, *periods: Period) -> DataFrame:
    """The published slices of the months given, or of all months.

    The manifest has a row for each write, so the newest folder of each month is picked on the driver.
    """
    path = path.rstrip("/")
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    if periods:
        manifest = manifest.where(F.col("RPStartDate").isin(*[p.start for p in periods]))
    newest = manifest.groupBy("RPStartDate").agg(F.max_by("folder", F.struct("written", "folder")).alias("folder")).collect()
    if not newest:
        raise ValueError(f"no such month is stored under {path}")
    return spark.read.option("mergeSchema", True).parquet(*[f"{path}/{row.folder}" for row in newest])


RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("RPStartDate", T.DateType()),
        T.StructField("month_id", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("run_start", T.TimestampType()),
        T.StructField("run_end", T.TimestampType()),
    ]
)


def append_run(spark: SparkSession, path: str, rp: Period, status: str, start: dt.datetime, end: dt.datetime | None) -> str:
    """Append one run row to the run log; a null end marks a run that did not finish."""
    run_id = uuid.uuid4().hex
    row = [(run_id, rp.start, rp.month_id, status, start, end)]
    spark.createDataFrame(row, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return run_id


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(path)


def csv_export(df: DataFrame, folder: str, kind: str, rp: Period, status: str, order_by: list | None = None) -> str:
    """Write an ordered CSV with a header into ``folder``, named by month, kind and status.

    The file is one CSV part inside a folder named like ``Mar_2024_counts_Provisional``.
    """
    tag = "" if status.lower() == "final" else f"_{status.capitalize()}"
    name = f"{rp.start.strftime('%b_%Y')}_{kind}{tag}"
    path = os.path.join(folder, name)
    out = df.orderBy(*order_by) if order_by else df
    out.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return path
