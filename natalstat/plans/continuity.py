"""Continuity of carer and personalised care plans.

A pregnancy is *placed* on a continuity pathway when its latest antenatal care plan
(type 05) with a continuity answer, recorded by gestation day 203, says Y and names
both a carer and a team. The *lagged* cohort is the day-203 cohort of four months
earlier, followed up to the reporting month. Every step is an equi-join on the
pregnancy key with date conditions as residuals, then a per-pregnancy reduction;
contacts are reduced to one row per contact (its latest version) before they are
counted, and the provider, system and region lookups are broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natalstat.functions.periods import Period, resolve_period
from natalstat.functions.rounding import format_number
from natalstat.operators import organisations as orgs
from natalstat.operators.cohorts import PREGNANCY, milestone_cohort, plan_asof
from natalstat.operators.gates import FAIL, PASS, provider_gate
from natalstat.operators.publish import PROVIDER, level_counts, with_rounding
from natalstat.operators.rollups import DEPRIVATION_CATEGORIES, add_up, equity_counts, parents
from natalstat.operators.versions import pick_latest
from natalstat.plans.pregnancies import ethnic_group, latest_mother_rows
from natalstat.sources.tables import Sources

PLACEMENT_DAY = 203
LAG_MONTHS = 4
ATTENDED = ("5", "6")
SHARE_WITH_NAMED_CARER = 0.7
# Personalised care plan milestones: plan type and gestation day.
PCP_MILESTONES = {"Antenatal": ("05", 119), "Birth": ("06", 245), "Postpartum": ("07", 259)}


def placed_cohort(src: Sources, rp: Period, lag: int = 0) -> DataFrame:
    """Day-203 cohort of month ``rp - lag`` with its as-of antenatal continuity plan and a placed flag."""
    month = rp.shift(-lag)
    cohort = milestone_cohort(src, month, PLACEMENT_DAY)
    plans = plan_asof(cohort, src.up_to("care_plans", month), "05", "ContCarePathInd", PLACEMENT_DAY)
    placed = (F.col("answer") == "Y") & F.col("CareProfLID").isNotNull() & F.col("TeamLocalID").isNotNull()
    return cohort.select(*PREGNANCY, "OrgCodeProvider", "AntenatalAppDate", "milestone_date").join(plans, list(PREGNANCY), "left").withColumn(
        "placed", F.coalesce(placed, F.lit(False))
    )


def latest_discharge(src: Sources, rp: Period, cohort: DataFrame) -> DataFrame:
    """Latest maternity discharge date per cohort pregnancy over its bookings up to the month (null if none).

    Booking history is first restricted to the cohort's pregnancies, so the
    aggregation never covers the whole history.
    """
    history = src.up_to("bookings", rp).join(cohort.select(*PREGNANCY).distinct(), list(PREGNANCY), "left_semi")
    return history.groupBy(*PREGNANCY).agg(F.max("DischargeDateMatService").alias("discharge_date"))


def episode_contacts(src: Sources, rp: Period, cohort: DataFrame) -> DataFrame:
    """Contacts of placed pregnancies from the plan date to the latest discharge (open if none).

    Each contact counts once, in its latest submitted version.
    """
    placed = cohort.where("placed")
    episodes = placed.select(*PREGNANCY, "plan_date", "CareProfLID", "TeamLocalID").join(
        latest_discharge(src, rp, placed), list(PREGNANCY), "left"
    )
    contacts = src.up_to("contacts", rp).join(episodes.select(*PREGNANCY), list(PREGNANCY), "left_semi")
    w = Window.partitionBy("UniqPregID", "CareConID").orderBy(F.col("UniqSubmissionID").desc(), F.col("MSD201_ID").desc())
    latest = contacts.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")
    return episodes.withColumnRenamed("CareProfLID", "named_carer").withColumnRenamed("TeamLocalID", "named_team").join(
        latest, list(PREGNANCY)
    ).where(
        (F.col("CContactDate") >= F.col("plan_date"))
        & (F.col("discharge_date").isNull() | (F.col("CContactDate") <= F.col("discharge_date")))
    )


def contacts_in_episode(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """Contacts of placed, lagged continuity pregnancies within their care episode."""
    src = Sources(spark, source_dir)
    rp = resolve_period(spark, source_dir, rp)
    cohort = placed_cohort(src, rp, LAG_MONTHS)
    return episode_contacts(src, rp, cohort).select(
        *PREGNANCY, "CareConID", "UniqSubmissionID", "CContactDate", "AttendCode", "plan_date", "discharge_date", "named_carer", "named_team"
    )


def _merged(src: Sources, rp: Period, df: DataFrame) -> DataFrame:
    return orgs.merged_provider_map(src.org_links, df, rp)


def with_demographics(src: Sources, rp: Period, cohort: DataFrame) -> DataFrame:
    """Adds ``ethnic_group`` and ``deprivation`` from the mother's latest demographic row at the merged provider."""
    latest = _merged(src, rp, latest_mother_rows(src, rp, cohort))
    key = ["Person_ID_Mother", "merged_provider"]
    one = pick_latest(latest, key, [F.desc("RPStartDate"), F.desc("RecordNumber"), F.desc("MSD001_ID")])
    decile = F.expr("try_cast(trim(Rank_IMD_Decile_2015) as int)")
    label = F.when(decile.between(1, 10), F.array(*map(F.lit, DEPRIVATION_CATEGORIES))[decile - 1])
    known = one.select(*key, ethnic_group().alias("ethnic_group"), label.alias("deprivation"))
    unknown = F.lit("Missing_Unknown")
    return cohort.join(known, key, "left").withColumns({c: F.coalesce(c, unknown) for c in ("ethnic_group", "deprivation")})


def _materialise(df: DataFrame) -> DataFrame:
    """Checkpoint a frame of one month's pregnancies that several counts read, when a checkpoint folder is set."""
    from natalstat.session import checkpoint_dir

    return df.checkpoint(eager=True) if checkpoint_dir(df.sparkSession) is not None else df


def continuity_counts(src: Sources, rp: Period) -> tuple[DataFrame, DataFrame]:
    """Provider counts of the six continuity DQ measures and the two continuity rates, and the rates' pregnancies."""
    current = _materialise(_merged(src, rp, placed_cohort(src, rp)))
    lagged = _materialise(_merged(src, rp, placed_cohort(src, rp, LAG_MONTHS)))
    discharge = latest_discharge(src, rp, lagged)
    episode = _materialise(episode_contacts(src, rp, lagged))
    staff = F.col("CareProfLID").isNotNull() | F.col("TeamLocalID").isNotNull()
    acts = _materialise(src.up_to("contact_activities", rp).where(staff).select("UniqPregID", "CareConID", "CareProfLID", "TeamLocalID").join(
        lagged.where("placed").select("UniqPregID"), "UniqPregID", "left_semi"
    ))
    with_named = episode.join(acts, ["UniqPregID", "CareConID"], "left").groupBy(*PREGNANCY, "CareConID", "AttendCode").agg(
        F.max((F.col("CareProfLID") == F.col("named_carer")) | (F.col("TeamLocalID") == F.col("named_team"))).alias("_with_named")
    )
    per_preg = with_named.groupBy(*PREGNANCY).agg(
        F.count_distinct("CareConID").alias("_contacts"),
        F.count_if(F.trim("AttendCode").isin(*ATTENDED)).alias("_attended"),
        F.count_if(F.trim("AttendCode").isin(*ATTENDED) & F.coalesce("_with_named", F.lit(False))).alias("_attended_named"),
    )
    lagged_pregs = lagged.select("UniqPregID").distinct()
    labour_acts = src.up_to("labour_activities", rp).select("UniqPregID", "CareProfLID", "TeamLocalID").join(
        lagged_pregs, "UniqPregID", "left_semi"
    )
    has_labour = src.up_to("labours", rp).select("UniqPregID").join(lagged_pregs, "UniqPregID", "left_semi").distinct().withColumn(
        "_labour", F.lit(True)
    )
    named_at_labour = lagged.where("placed").select("UniqPregID", "CareProfLID", "TeamLocalID").join(
        labour_acts.withColumnRenamed("CareProfLID", "_lc").withColumnRenamed("TeamLocalID", "_lt"), "UniqPregID"
    ).where((F.col("_lc") == F.col("CareProfLID")) | (F.col("_lt") == F.col("TeamLocalID"))).select("UniqPregID").distinct().withColumn(
        "_named_at_labour", F.lit(True)
    )
    professional_at_labour = labour_acts.where(F.col("CareProfLID").isNotNull()).select("UniqPregID").distinct().withColumn("_prof", F.lit(True))
    lag_rows = _materialise(
        lagged.join(discharge, list(PREGNANCY), "left")
        .join(per_preg, list(PREGNANCY), "left")
        .join(has_labour, "UniqPregID", "left")
        .join(named_at_labour, "UniqPregID", "left")
        .join(professional_at_labour, "UniqPregID", "left")
    )
    placed, lab = F.col("placed"), F.coalesce("_labour", F.lit(False))
    share_ok = F.coalesce(F.col("_attended_named") >= F.lit(SHARE_WITH_NAMED_CARER) * F.col("_attended"), F.lit(False)) & (F.col("_attended") > 0)
    ongoing = placed & F.col("discharge_date").isNotNull() & share_ok & (~lab | F.coalesce("_named_at_labour", F.lit(False)))
    lag_measures = {
        "COCDQ06": (placed, F.col("discharge_date") >= F.col("plan_date")),
        "COCDQ07": (placed, F.coalesce(F.col("_contacts"), F.lit(0)) >= 3),
        "COCDQ09": (placed & lab, F.coalesce("_prof", F.lit(False))),
        "COC_Receiving_Ongoing": (F.lit(True), ongoing),
    }
    cur_measures = {
        "COCDQ04": (F.lit(True), F.col("answer").isNotNull()),
        "COCDQ05": (F.col("answer") == "Y", F.col("CareProfLID").isNotNull() & F.col("TeamLocalID").isNotNull()),
        "COC_by_28weeks": (F.lit(True), placed),
    }
    parts = []
    for frame, measures in ((current, cur_measures), (lag_rows, lag_measures)):
        for name, (den, num) in measures.items():
            counted = level_counts(frame, list(PREGNANCY), [(PROVIDER, F.col("merged_provider"))], {name: num}, den)
            parts.append(counted)
    # An attended contact counts if a professional is named at one of its activities.
    staffed = acts.where(F.col("CareProfLID").isNotNull()).select("UniqPregID", "CareConID").distinct().withColumn("_staffed", F.lit(True))
    contact_rows = episode.drop("OrgCodeProvider").join(lagged.select(*PREGNANCY, "merged_provider"), list(PREGNANCY)).join(
        staffed, ["UniqPregID", "CareConID"], "left"
    )
    dq08 = contact_rows.groupBy("merged_provider").agg(
        F.count_if(F.trim("AttendCode").isin(*ATTENDED) & F.col("_staffed")).alias("numerator"), F.count(F.lit(1)).alias("denominator")
    ).select(F.lit(PROVIDER).alias("Org_Level"), F.col("merged_provider").alias("Org_Code"), F.lit("COCDQ08").alias("Indicator"),
             F.col("numerator").cast("long"), F.col("denominator").cast("long"))
    parts.append(dq08)
    pregnancies = current.select(F.lit("COC_by_28weeks").alias("Indicator"), "merged_provider", *PREGNANCY, placed.alias("yes")).unionByName(
        lag_rows.select(F.lit("COC_Receiving_Ongoing").alias("Indicator"), "merged_provider", *PREGNANCY, F.coalesce(ongoing, F.lit(False)).alias("yes"))
    )
    return reduce(DataFrame.unionByName, parts), pregnancies


DQ_GATES = {"COC_by_28weeks": ("COCDQ04", "COCDQ05"), "COC_Receiving_Ongoing": ("COCDQ06", "COCDQ07", "COCDQ08", "COCDQ09")}


def _long_rows(df: DataFrame, withheld: Column | None = None) -> DataFrame:
    """Numerator, Denominator, Rate and (where ``Result`` is given) Result rows; withheld ones show 0, 0 and 'Low DQ'."""
    df = with_rounding(df)
    hidden = F.lit(False) if withheld is None else withheld
    shown = {
        "Numerator": F.when(hidden, "0").otherwise(format_number("numerator_rounded")),
        "Denominator": F.when(hidden, "0").otherwise(format_number("denominator_rounded")),
        "Rate": F.when(hidden, "Low DQ").otherwise(format_number(F.coalesce("rate", F.lit(0.0)))),
    }
    if "Result" in df.columns:
        shown["Result"] = F.col("Result")
    values = F.array(*[F.struct(F.lit(name).alias("Currency"), value.alias("Value")) for name, value in shown.items()])
    rows = df.select("Org_Level", "Org_Code", "Indicator", F.explode(values).alias("_c"))
    return rows.select("Org_Level", "Org_Code", "Indicator", "_c.Currency", "_c.Value").where(F.col("Value").isNotNull())


def continuity_parts(src: Sources, rp: Period) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Long rows of the DQ measures, of the two rates, and of the rates by ethnic group and deprivation.

    DQ measures pass with a rounded rate above 5 and show their values with Pass or Fail; a provider that lacks one fails
    it with zeros. A rate is published for a provider only when all its DQ measures passed; other providers show 0, 0 and
    'Low DQ', in the breakdowns too, and leave the roll-ups, which add up the passing providers' counts.
    """
    found, pregnancies = continuity_counts(src, rp)
    counts = _materialise(found)
    measures = [m for needed in DQ_GATES.values() for m in needed]
    every = counts.select("Org_Level", "Org_Code").distinct().withColumn("Indicator", F.explode(F.array(*map(F.lit, measures))))
    dq = with_rounding(every.join(counts, ["Org_Level", "Org_Code", "Indicator"], "left").fillna(0, ["numerator", "denominator"]))
    dq = dq.withColumn("Result", F.when(F.col("rate") > 5, PASS).otherwise(FAIL))
    gates = provider_gate(dq, DQ_GATES).withColumnRenamed("Rate", "Indicator")
    passing = _materialise(gates.where("gate_pass").drop("gate_pass"))
    bridge = parents(src, rp)
    failed = (F.col("Org_Level") == PROVIDER) & F.col("_passed").isNull()
    passed = passing.withColumn("_passed", F.lit(True))

    rates = counts.where(F.col("Indicator").isin(*DQ_GATES))
    rolled = add_up(rates.join(passing, ["Org_Code", "Indicator"], "left_semi"), bridge, ["Indicator"], ["numerator", "denominator"])
    rate_rows = _long_rows(rates.unionByName(rolled).join(passed, ["Org_Code", "Indicator"], "left"), failed)
    by_group = equity_counts(with_demographics(src, rp, pregnancies), bridge, passing, PREGNANCY)
    by_group = by_group.join(passed.withColumnRenamed("Indicator", "measure"), ["Org_Code", "measure"], "left")
    return _long_rows(dq), rate_rows, _long_rows(by_group, failed)


def continuity_frame(src: Sources, rp: Period) -> DataFrame:
    """Continuity-of-carer measures in long publication form: DQ measures, rates and their equity breakdowns."""
    rows = reduce(DataFrame.unionByName, continuity_parts(src, rp))
    return rows.select(F.lit(rp.start).alias("RPStartDate"), "Org_Level", "Org_Code", "Indicator", "Currency", "Value")


def care_plan_milestone_rows(src: Sources, rp: Period) -> DataFrame:
    """Per milestone plan and for all three plans: cohort pregnancies with a latest personalised-plan answer of Y."""
    parts = []
    flags = {}
    for name, (plan_type, day) in PCP_MILESTONES.items():
        cohort = milestone_cohort(src, rp, day)
        plans = plan_asof(cohort, src.up_to("care_plans", rp), plan_type, "MatPersCarePlanInd", day, keep_ties=True)
        rows = cohort.select(*PREGNANCY, "OrgCodeProvider").join(plans.select(*PREGNANCY, "answer"), list(PREGNANCY), "left")
        parts.append(rows.select(*PREGNANCY, "OrgCodeProvider", F.lit(f"PCP_{name}").alias("Indicator"), (F.col("answer") == "Y").alias("_yes")))
    # All three: the day-259 cohort with a Y answer on each plan by its own milestone.
    base = milestone_cohort(src, rp, PCP_MILESTONES["Postpartum"][1])
    ok = base.select(*PREGNANCY, "OrgCodeProvider")
    for name, (plan_type, day) in PCP_MILESTONES.items():
        plans = plan_asof(base, src.up_to("care_plans", rp), plan_type, "MatPersCarePlanInd", day)
        flags[name] = plans.select(*PREGNANCY, (F.col("answer") == "Y").alias(f"_{name}"))
        ok = ok.join(flags[name], list(PREGNANCY), "left")
    all_three = ok.select(
        *PREGNANCY, "OrgCodeProvider", F.lit("PCP_All_Three").alias("Indicator"),
        F.coalesce(reduce(lambda a, b: a & b, [F.col(f"_{n}") for n in PCP_MILESTONES]), F.lit(False)).alias("_yes"),
    )
    return reduce(DataFrame.unionByName, parts + [all_three])


def care_plan_frame(src: Sources, rp: Period) -> DataFrame:
    """Personalised care plan measures, and that of all three plans by ethnic group and deprivation, in long form.

    A provider passes a measure when its rounded rate is at least 5; the counts of passing providers are added up to
    system, region, peer group and national level.
    """
    rows = _materialise(_merged(src, rp, care_plan_milestone_rows(src, rp)).withColumn("yes", F.coalesce("_yes", F.lit(False))))
    units = rows.groupBy("Indicator", F.col("merged_provider").alias("Org_Code"), *PREGNANCY).agg(F.max("yes").alias("yes"))
    counts = units.groupBy("Indicator", "Org_Code").agg(F.count_if("yes").alias("numerator"), F.count("*").alias("denominator"))
    counts = with_rounding(counts).withColumn("Result", F.when(F.col("rate") >= 5, PASS).otherwise(FAIL))
    counts = _materialise(counts.select(F.lit(PROVIDER).alias("Org_Level"), "Org_Code", "Indicator", "numerator", "denominator", "Result"))
    passing = counts.where(F.col("Result") == PASS)
    bridge = parents(src, rp)
    rolled = add_up(passing, bridge, ["Indicator"], ["numerator", "denominator"]).withColumn("Result", F.lit(None).cast("string"))
    all_three = with_demographics(src, rp, rows.where(F.col("Indicator") == "PCP_All_Three"))
    by_group = equity_counts(all_three, bridge, passing.select("Org_Code", "Indicator"), PREGNANCY)
    return _long_rows(counts.unionByName(rolled)).unionByName(_long_rows(by_group)).select(
        F.lit(rp.start).alias("RPStartDate"), "Org_Level", "Org_Code", "Indicator", "Currency", "Value"
    )


def continuity_of_carer_publication(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """Continuity-of-carer DQ measures and rates, gated and rolled up, in long form."""
    return continuity_frame(Sources(spark, source_dir), resolve_period(spark, source_dir, rp))


def personalised_care_plan_publication(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """Personalised care plan measures at three milestones and for all three plans, in long form."""
    return care_plan_frame(Sources(spark, source_dir), resolve_period(spark, source_dir, rp))


def continuity_equity(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """Both continuity rates by ethnic group and deprivation decile at every level, empty categories included."""
    rp = resolve_period(spark, source_dir, rp)
    rows = continuity_parts(Sources(spark, source_dir), rp)[2]
    return rows.select(F.lit(rp.start).alias("RPStartDate"), "Org_Level", "Org_Code", "Indicator", "Currency", "Value")
