"""Month slices survive failed writes; profile bands come in reading order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from natalstat.functions.periods import Period
from natalstat.plans.profile import band_rank
from natalstat.sources import stores

JUNE, JULY = Period.of("2023-06-01"), Period.of("2023-07-01")


def test_failed_write_leaves_the_month_as_it_was(spark, scratch):
    path = f"{scratch}/store"
    read = lambda *months: sorted((r.RPStartDate.month, r.n) for r in stores.read_periods(spark, path, *months).collect())
    stores.period_overwrite(spark.range(3).select(F.col("id").alias("n")), path, JUNE)
    stores.period_overwrite(spark.range(1).select(F.col("id").alias("n")), path, JULY)
    # The last of the rows fails on purpose, after others were written.
    failing = spark.range(0, 1000, 1, 4).select(F.when(F.col("id") == 999, F.raise_error(F.lit("lost"))).otherwise(F.col("id")).cast("long").alias("n"))
    with pytest.raises(Exception, match="lost"):
        stores.period_overwrite(failing, path, JUNE)
    assert read(JUNE) == [(6, 0), (6, 1), (6, 2)] and read() == [*read(JUNE), (7, 0)]
    stores.period_overwrite(spark.range(1).select((F.col("id") + 7).alias("n")), path, JUNE)
    assert read() == [(6, 7), (7, 0)]
    stores.period_overwrite(spark.range(0).select(F.col("id").alias("n")), path, JUNE)
    assert read(JUNE) == []
    with pytest.raises(ValueError, match="no such month"):
        stores.read_periods(spark, path, Period.of("2020-01-01"))


def test_bands_come_in_reading_order(spark):
    bands = ["45 or Over", "Under 20", "N", "20 to 24", "Y", "5+", None, "141+ days", "10"]
    rows = spark.createDataFrame([(b,) for b in bands], "band string").orderBy(band_rank(F.col("band")), "band")
    assert [r.band for r in rows.collect()] == ["Y", "N", "5+", "10", "141+ days", "20 to 24", "45 or Over", None, "Under 20"]
