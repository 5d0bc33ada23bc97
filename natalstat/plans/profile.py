"""Provider profiles: ten banded indicators as rounded counts and whole per cents, with BMI bands.

Each indicator is a banded dimension of the booking or birth base tables. For every
provider, peer group and nationally, the share of units in each band is the
distinct units in the band over the distinct units with any band, computed from
rounded counts and shown as a whole per cent (halves to even). Providers are not
merged here: a profile describes the organisation that submitted. National counts
of 1-7 are shown as 0; elsewhere they are shown as 5.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalstat.functions.periods import Period, resolve_period
from natalstat.functions.rounding import round5
from natalstat.operators.publish import NATIONAL, NATIONAL_CODE, PEER_LEVEL, PROVIDER
from natalstat.plans import counts, measures
from natalstat.sources.tables import Sources

# The profile's indicators: base table and dimension.
PROFILE_INDICATORS = (
    ("bookings", "AgeAtBookingMotherGroup"),
    ("bookings", "ComplexSocialFactorsInd"),
    ("bookings", "DeprivationDecileAtBooking"),
    ("bookings", "EthnicCategoryMotherGroup"),
    ("bookings", "GestAgeFormalAntenatalBookingGroup"),
    ("bookings", "SmokingStatusGroupBooking"),
    ("bookings", "PreviousLiveBirthsGroup"),
    ("births", "BabyFirstFeedBreastMilkStatus"),
    ("births", "GestationLengthBirthGroup37"),
    ("births", "PlaceTypeActualDeliveryMidwifery"),
)


def profile_frame(src: Sources, rp: Period) -> DataFrame:
    """Profile rows: level, organisation, indicator, band, rounded counts and whole per cent."""
    bases = {"bookings": counts.booking_base(src, rp), "births": counts.birth_base(src, rp)}
    parts = []
    for table, base in bases.items():
        dims = [d for t, d in PROFILE_INDICATORS if t == table]
        rows = base.where(F.col("Dimension").isin(*dims))
        lv = F.explode(F.array(
            F.struct(F.lit(PROVIDER).alias("Org_Level"), F.col("OrgCodeProvider").alias("Org_Code")),
            F.struct(F.lit(PEER_LEVEL).alias("Org_Level"), F.coalesce("peer_group", F.lit("Unknown")).alias("Org_Code")),
            F.struct(F.lit(NATIONAL).alias("Org_Level"), F.lit(NATIONAL_CODE).alias("Org_Code")),
        ))
        expanded = rows.select("unit", "Dimension", "Measure", lv.alias("_l")).select("unit", "Dimension", "Measure", "_l.*")
        band = expanded.groupBy("Org_Level", "Org_Code", "Dimension", "Measure").agg(F.count_distinct("unit").alias("numerator"))
        total = expanded.groupBy("Org_Level", "Org_Code", "Dimension").agg(F.count_distinct("unit").alias("denominator"))
        parts.append(band.join(total, ["Org_Level", "Org_Code", "Dimension"]))
    out = reduce(DataFrame.unionByName, parts)
    national = F.col("Org_Level") == NATIONAL
    num_r = F.when(national & (F.col("numerator") <= 7), F.lit(0).cast("long")).otherwise(round5("numerator"))
    out = out.withColumn("numerator_rounded", num_r).withColumn("denominator_rounded", round5("denominator"))
    pct = F.bround(F.try_divide(F.col("numerator_rounded") * 100.0, F.col("denominator_rounded")), 0).cast("long")
    return out.select(
        F.lit(rp.start).alias("RPStartDate"), "Org_Level", "Org_Code", F.col("Dimension").alias("Indicator"),
        F.col("Measure").alias("Band"), "numerator_rounded", "denominator_rounded", F.coalesce(pct, F.lit(0)).alias("percent"),
    )


def band_rank(band: Column) -> Column:
    """Sort key of a profile's bands, read from their labels: yes, no, then by leading digits, others last."""
    answer = F.upper(band)
    digits = F.regexp_extract(band, r"^[0-9]{1,2}", 0)
    return F.when(answer.isin("Y", "YES"), 1).when(answer.isin("N", "NO"), 2).when(digits != "", digits.cast("int")).otherwise(999)


def provider_profile_frame(src: Sources, rp: Period) -> DataFrame:
    """The ten profile indicators with the BMI distribution of passing providers appended, bands in reading order."""
    bmi = measures.bmi_distribution_frame(src, rp).where(F.col("Org_Level").isin(PROVIDER, PEER_LEVEL, NATIONAL)).select(
        F.lit(rp.start).alias("RPStartDate"), "Org_Level", "Org_Code", F.lit("BMI_At_Booking").alias("Indicator"),
        F.col("Indicator").alias("Band"), "numerator_rounded", "denominator_rounded",
        F.coalesce(F.bround(F.try_divide(F.col("numerator_rounded") * 100.0, F.col("denominator_rounded")), 0).cast("long"), F.lit(0)).alias("percent"),
    )
    return profile_frame(src, rp).unionByName(bmi).orderBy("Org_Level", "Org_Code", "Indicator", band_rank(F.col("Band")), "Band")


def provider_profile_extract(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """Provider, peer-group and national profiles of the month."""
    return provider_profile_frame(Sources(spark, source_dir), resolve_period(spark, source_dir, rp))
