"""Record-level derivations as queries: smoking status, Robson groups, lesions and deliveries.

Each takes the source folder and a reporting month (default: the newest submitted
month) and returns the derived rows, which the counts and clinical measures build on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalstat.functions.periods import resolve_period
from natalstat.functions.rounding import rate, round5
from natalstat.operators import deliveries
from natalstat.operators import derivations as smoking
from natalstat.operators.cohorts import PREGNANCY, latest_booking
from natalstat.operators.publish import NATIONAL, NATIONAL_CODE, PROVIDER
from natalstat.plans.common import in_month
from natalstat.sources.tables import Sources


def smoking_at_booking(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """Smoking status at booking of each pregnancy in the month, by its latest booking (null without evidence)."""
    rows = smoking.smoking_at_booking(Sources(spark, source_dir), resolve_period(spark, source_dir, rp))
    return latest_booking(rows)


def smoking_at_delivery(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """Smoking status at delivery per pregnancy with a labour in the last three months."""
    return smoking.smoking_at_delivery(Sources(spark, source_dir), resolve_period(spark, source_dir, rp))


def robson_groups(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """Robson groups per delivery of the month; a delivery can match several."""
    return deliveries.robson_groups(Sources(spark, source_dir), resolve_period(spark, source_dir, rp))


def genital_trauma_groups(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """First genital tract lesion type per vaginal delivery of the month, with its group."""
    return deliveries.genital_trauma(Sources(spark, source_dir), resolve_period(spark, source_dir, rp))


def deliveries_base(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """Delivery rows per mother with method group, lesion and CO band for the delivery counts."""
    return deliveries.deliveries_base(Sources(spark, source_dir), resolve_period(spark, source_dir, rp))


# Label of women with no derived smoking status.
NOT_RECORDED = "Not recorded"


def smoking_status_rows(src: Sources, rp) -> DataFrame:
    """One row per woman, stage and derived status: booked in the month, and delivered of a baby born in it.

    Booking statuses come from the month's booking rows with an appointment in the month;
    delivery statuses from the pregnancy of each baby born in the month. A woman with
    two pregnancies can hold two statuses at one stage.
    """
    status = F.coalesce(F.col("smoking_status"), F.lit(NOT_RECORDED)).alias("Status")
    booked = smoking.smoking_at_booking(src, rp).where(in_month("AntenatalAppDate", rp)).select(
        "OrgCodeProvider", "Person_ID_Mother", F.lit("Booking").alias("Stage"), status
    )
    births = src.month("babies", rp).where(in_month("PersonBirthDateBaby", rp)).select("OrgCodeProvider", *PREGNANCY).distinct()
    at_delivery = smoking.smoking_at_delivery(src, rp)
    delivered = births.join(at_delivery, list(PREGNANCY), "left").select(
        "OrgCodeProvider", "Person_ID_Mother", F.lit("Delivery").alias("Stage"), status
    )
    return booked.unionByName(delivered).distinct()


def smoking_status_counts(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """Women booked and women delivered in a month by derived smoking status, per provider and nationally.

    Puts the booking and delivery derivations side by side, so a provider whose two
    statuses disagree sharply (or whose delivery status is mostly not recorded) stands
    out. ``women`` counts distinct women with the status, ``total`` distinct women at
    the stage; both are also given rounded for publication, with the share of rounded
    counts. Counting is two-stage (woman, then organisation), so a large provider's
    rows spread over all tasks before they are summed.
    """
    src = Sources(spark, source_dir)
    rp = resolve_period(spark, source_dir, rp)
    rows = smoking_status_rows(src, rp)
    levels = F.explode(
        F.array(
            F.struct(F.lit(PROVIDER).alias("Org_Level"), F.col("OrgCodeProvider").alias("Org_Code")),
            F.struct(F.lit(NATIONAL).alias("Org_Level"), F.lit(NATIONAL_CODE).alias("Org_Code")),
        )
    )
    leveled = rows.select("Person_ID_Mother", "Stage", "Status", levels.alias("_l")).select("_l.*", "Stage", "Status", "Person_ID_Mother")
    women = leveled.distinct().groupBy("Org_Level", "Org_Code", "Stage", "Status").agg(F.count(F.lit(1)).alias("women"))
    totals = leveled.select("Org_Level", "Org_Code", "Stage", "Person_ID_Mother").distinct().groupBy("Org_Level", "Org_Code", "Stage").agg(
        F.count(F.lit(1)).alias("total")
    )
    out = women.join(totals, ["Org_Level", "Org_Code", "Stage"])
    return out.select(
        F.lit(rp.start).alias("RPStartDate"), "Org_Level", "Org_Code", "Stage", "Status", "women", "total",
        round5("women").alias("women_rounded"), round5("total").alias("total_rounded"),
        rate(round5("women"), round5("total"), 100, 1).alias("share"),
    )
