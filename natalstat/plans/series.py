"""The twelve clinical rates of many reporting months in one pass.

A rate looks back on one to three months of records. Instead of one plan per month, every record
is spread over the reporting months whose window holds it, and the month becomes part of each
grouping and join key. The counts equal those that the single-month measures give for each month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalstat.functions import codes
from natalstat.functions.periods import Period, spread_over_months
from natalstat.operators import derivations as smoking
from natalstat.operators.organisations import merger_links_by_month
from natalstat.operators.sizing import broadcast_small, by_shuffle
from natalstat.plans import cqim
from natalstat.plans.common import code_int
from natalstat.sources.tables import Sources

# Months before its reporting month that the longest look-back window begins.
LONGEST_LOOK_BACK = 3


def providers_by_month(src: Sources, first: Period, last: Period) -> DataFrame:
    """``month, OrgCodeProvider, merged_provider`` of each month's submitters, after one-hop mergers as at its end."""
    submitted = src.months("submissions", first, last).select(F.col("RPStartDate").alias("month"), "OrgCodeProvider").distinct()
    links = merger_links_by_month(src.org_links)
    end = F.last_day("month")
    open_then = (F.col("opened") < end) & (F.col("closed").isNull() | (F.col("closed") >= end))
    return submitted.join(broadcast_small(links), (F.col("OrgCodeProvider") == F.col("predecessor")) & open_then, "left").select(
        "month", "OrgCodeProvider", F.coalesce("successor", "OrgCodeProvider").alias("merged_provider")
    ).distinct()


def _in_window(column: str, back: int, length: int) -> Column:
    """Whether a date lies in the reporting month's look-back window."""
    return F.col(column).between(F.add_months("month", -back), F.last_day(F.add_months("month", length - 1 - back)))


def _births(src: Sources, first: Period, last: Period) -> DataFrame:
    """Babies by reporting month, with the evidence that the rates over births need."""
    start = first.shift(-LONGEST_LOOK_BACK)

    def spread(df: DataFrame, window: tuple[int, int]) -> DataFrame:
        return spread_over_months(df, window, first, last)

    babies = spread(src.months("babies", start, last), (LONGEST_LOOK_BACK, LONGEST_LOOK_BACK + 1))
    labours, acts = src.months("labours", start, last), src.months("labour_activities", start, last)
    singles = labours.groupBy("UniqPregID", "RPStartDate").agg(F.max(F.col("BirthsPerLabandDel") == 1).alias("_singleton"))
    onset, caesarean, began = code_int("LabourOnsetMethod"), F.col("CaesareanDate"), F.col("LabourOnsetDate")
    onsets = spread(labours, (2, 3)).groupBy("month", "LabourDeliveryID", "UniqPregID").agg(
        F.max((onset == 1) & began.isNotNull() & (caesarean.isNull() | (caesarean > began))).alias("_robson1_onset"),
        F.max(onset.isin(2, 3, 4, 5) | (caesarean.isNotNull() & began.isNull())).alias("_robson2_onset"),
        F.lit(True).alias("_labour_in_window"),
    )
    history = src.up_to("bookings", last).join(by_shuffle(babies.select("UniqPregID").distinct()), "UniqPregID", "left_semi")
    live, still, sections = F.col("PreviousLiveBirths"), F.col("PreviousStillBirths"), F.col("PreviousCaesareanSections")
    none = [(c == 0) | c.isNull() for c in (live, still, sections)]
    by_record = history.groupBy("UniqPregID", "RecordNumber").agg(
        F.max(none[0] & none[1] & none[2] & (live.isNotNull() | still.isNotNull() | sections.isNotNull())).alias("_first_birth"),
        F.max(sections.between(1, 20)).alias("_previous_caesarean"),
    )
    booked = history.groupBy("UniqPregID", "OrgCodeProvider").agg(F.min("RPStartDate").alias("_booked_in"))
    one_before = spread(history.where(((live == 1) | (still == 1)) & (sections == 1)), (2, 3))
    one_before = one_before.select("month", "UniqPregID", "OrgCodeProvider", F.lit(True).alias("_vbac_history")).distinct()
    loss = F.floor(F.col("ObsValue").try_cast("double"))
    bled = spread(acts.where(F.col("ObsCode").isin(*codes.BLOOD_LOSS_RATE) & (loss >= 1500)), (3, 3)).where(_in_window("ClinInterDateMother", 3, 3))
    bled = bled.select("month", "UniqPregID", "Person_ID_Mother", "OrgCodeProvider", F.lit(True).alias("_pph_1500")).distinct()
    tears = acts.where(F.col("GenitalTractTraumaticLesion").isin(*codes.SEVERE_TEARS))
    tears = tears.select("Person_ID_Mother", "RPStartDate", F.lit(True).alias("_severe_tear")).distinct()
    intervened = acts.where(cqim.intervention()).select("UniqPregID", "RPStartDate", F.lit(True).alias("_intervention")).distinct()
    apgar = src.months("baby_activities", start, last).where(F.col("MasterSnomedCTObsCode") == "169909004")
    apgar = apgar.groupBy("UniqPregID", "RPStartDate").agg(F.max(F.col("ApgarScore").try_cast("double")).alias("ApgarScore"))
    status = F.col("smoking_status")
    delivery = smoking.smoking_at_delivery_by_month(src, first, last).groupBy("month", "UniqPregID").agg(
        F.when(F.max(status == smoking.SMOKER), smoking.SMOKER).when(F.max(status == smoking.NON_SMOKER), smoking.NON_SMOKER).alias("delivery_status")
    )
    return (
        babies.join(by_shuffle(singles), ["UniqPregID", "RPStartDate"], "left")
        .join(by_shuffle(apgar), ["UniqPregID", "RPStartDate"], "left")
        .join(by_shuffle(intervened), ["UniqPregID", "RPStartDate"], "left")
        .join(by_shuffle(delivery), ["month", "UniqPregID"], "left")
        .join(by_shuffle(by_record), ["UniqPregID", "RecordNumber"], "left")
        .join(by_shuffle(booked), ["UniqPregID", "OrgCodeProvider"], "left")
        .join(by_shuffle(one_before), ["month", "UniqPregID", "OrgCodeProvider"], "left")
        .join(by_shuffle(bled), ["month", "UniqPregID", "Person_ID_Mother", "OrgCodeProvider"], "left")
        .join(by_shuffle(onsets), ["month", "LabourDeliveryID", "UniqPregID"], "left")
        .join(by_shuffle(tears), ["Person_ID_Mother", "RPStartDate"], "left")
        .withColumn("_booked", F.col("_booked_in") <= F.col("month"))
    )


def _bookings(src: Sources, first: Period, last: Period) -> DataFrame:
    rows = smoking.smoking_at_booking(src, last, first).withColumn("month", F.col("RPStartDate"))
    return rows.where(_in_window("AntenatalAppDate", 0, 1))


def rate_series(src: Sources, first: Period, last: Period) -> DataFrame:
    """``RPStartDate, Org_Code, Indicator, numerator, denominator`` of the twelve clinical rates, unrounded.

    One row for every reporting month from ``first`` to ``last``, rate, and merged provider that submitted in the
    month or has counts in it.
    """
    specs = [r.spec for r in cqim.rate_specs()]
    now = providers_by_month(src, first.shift(-1), last)
    month_before = now.withColumn("month", F.add_months("month", 1))
    # A rate of last month's births also counts the providers that submitted then.
    header = now.withColumn("now", F.lit(True)).unionByName(month_before.withColumn("now", F.lit(False)))
    header = header.where(F.col("month").between(F.lit(first.start), F.lit(last.start)))
    header = header.groupBy("month", "OrgCodeProvider", "merged_provider").agg(F.max("now").alias("now"))

    def counted(rows: DataFrame, own: list[cqim.Spec]) -> DataFrame:
        def within(s: cqim.Spec) -> Column:
            births = s.frame != "bookings"
            dated = _in_window("RPStartDate", s.back, s.length) & _in_window("PersonBirthDateBaby", s.back, s.length) if births else F.lit(True)
            return dated if s.frame == "births_two_headers" else dated & F.col("now")

        return cqim.count_units(rows.join(broadcast_small(header), ["month", "OrgCodeProvider"]), own, ["month", "merged_provider"], within)

    found = counted(_births(src, first, last), [s for s in specs if s.frame != "bookings"]).unionByName(
        counted(_bookings(src, first, last), [s for s in specs if s.frame == "bookings"])
    )
    providers = now.where(F.col("month") >= F.lit(first.start)).select("month", "merged_provider").distinct()
    grid = providers.withColumn("Indicator", F.explode(F.array(*[F.lit(s.name) for s in specs])))
    return grid.join(found, ["month", "merged_provider", "Indicator"], "full").select(
        F.col("month").alias("RPStartDate"), F.col("merged_provider").alias("Org_Code"), "Indicator",
        F.coalesce("numerator", F.lit(0)).alias("numerator"), F.coalesce("denominator", F.lit(0)).alias("denominator"),
    )
