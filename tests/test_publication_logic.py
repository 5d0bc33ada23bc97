"""Shared publication logic on small built inputs: gates, cubes, template zero-fill, windows, field profiles."""

from __future__ import annotations

import datetime as dt

import duckdb
import pandas as pd
from pyspark.sql import functions as F

from natalstat.functions.periods import Period
from natalstat.operators.gates import Bounds, threshold_pass, threshold_pass_columns
from natalstat.plans import counts, cqim, dashboard, measures, quality
from natalstat.sources.tables import Sources
from tests.tables import RP, d, record, submission, write_tables

PERIOD = Period(RP)


def _f(value):
    return None if value is None else float(value)


def test_threshold_columns_agree_with_literal_bounds(spark):
    pairs = [(0, 0), (0, 5), (5, 0), (7, 10), (70, 100), (69, 100), (1, 3), (2, 3), (40, 100), (41, 100), (1, 1), (2, 1)]
    bounds = [Bounds(0.7), Bounds(None, 0.6), Bounds(0.005, 0.5), Bounds(0.4, inclusive=False), Bounds(1, 1)]
    rows = [(n, dd, _f(b.minimum), _f(b.maximum), b.inclusive, i) for i, b in enumerate(bounds) for n, dd in pairs]
    df = spark.createDataFrame(rows, "n long, d long, lo double, hi double, inc boolean, b int")
    by_cols = df.withColumn("ok", threshold_pass_columns(F.col("n"), F.col("d"), F.col("lo"), F.col("hi"), F.col("inc")))
    got = {(r.n, r.d, r.b): r.ok for r in by_cols.collect()}
    for i, b in enumerate(bounds):
        lit = df.where(F.col("b") == i).withColumn("ok", threshold_pass(F.col("n"), F.col("d"), b)).collect()
        for r in lit:
            assert got[(r.n, r.d, i)] == r.ok, (r.n, r.d, b)
    # Spot checks of the rules: ratio at 3 dp within the range; n > 0 over d = 0 passes without a maximum.
    assert got[(70, 100, 0)] and not got[(69, 100, 0)]
    assert got[(5, 0, 0)] and not got[(5, 0, 1)]
    assert got[(0, 5, 1)] and got[(1, 1, 4)] and not got[(2, 1, 4)]
    assert not got[(40, 100, 3)] and got[(41, 100, 3)]


def test_geography_cube_counts_distinct_units_per_level(spark):
    # Made-up base rows: woman W1 appears at two providers; W2 twice at one provider.
    rows = [
        ("W1", "P1", "R1", "G1", "S1", "C", "L1", "X1", 30.0, "Total", "Total"),
        ("W1", "P2", "R1", "G1", "S2", "C", "L1", "X2", 30.0, "Total", "Total"),
        ("W2", "P1", "R1", "G1", "S1", "C", "L2", "X1", 21.0, "Total", "Total"),
        ("W2", "P1", "R1", "G1", "S1", "C", "L2", "X1", 21.0, "Total", "Total"),
    ]
    base = spark.createDataFrame(
        rows,
        "unit string, OrgCodeProvider string, region_code string, peer_group string, system_code string, "
        "commissioner_code string, la_code string, site_code string, _mean double, Dimension string, Measure string",
    )
    cube = counts.geography_cube(base, "Women", "AgeAtBookingMotherAvg", total_dimension="Total").collect()
    got = {(r.Dimension, r.Org_Level, r.Org_Code): r.Value for r in cube}
    assert got[("Total", "National", "ALL")] == 2
    assert got[("Total", "Provider", "P1")] == 2 and got[("Total", "Provider", "P2")] == 1
    assert got[("Total", "NHS England (Region)", "R1")] == 2
    # The mean is over base rows, so W2's repeated row weighs twice: (30 + 30 + 21 + 21) / 4.
    assert got[("AgeAtBookingMotherAvg", "National", "ALL")] == round((30 + 30 + 21 + 21) / 4)


def test_template_zero_fills_submitting_providers(spark, scratch):
    tables = {
        "submissions": [submission(1, "R1"), submission(2, "R2")],
        "babies": [
            record("MSD401_ID", 1, sub=1, org="R1", mother="M1", UniqPregID="P1", Person_ID_Baby="B1", PersonBirthDateBaby=d("2023-06-02")),
            record("MSD401_ID", 2, sub=1, org="R1", mother="M2", UniqPregID="P2", Person_ID_Baby="B2", PersonBirthDateBaby=d("2023-06-03")),
        ],
    }
    src = Sources(spark, write_tables(spark, scratch, tables))
    den = src.babies.select("OrgCodeProvider", "Person_ID_Mother", "UniqPregID")
    num = den.where(F.col("UniqPregID") == "P1")
    out = measures.publish_measure(src, PERIOD, "Test", den, num, ["Person_ID_Mother", "UniqPregID"]).collect()
    got = {(r.Org_Level, r.Org_Code): (r.numerator, r.denominator, r.numerator_rounded, r.rate) for r in out}
    assert got[("Provider", "R1")] == (1, 2, 5, 100.0)
    assert got[("Provider", "R2")] == (0, 0, 0, None)
    assert got[("National", "ALL")][:2] == (1, 2)


def test_running_rate_is_a_cumulative_sum(spark, sf001):
    src = Sources(spark, sf001)
    rp = Period(dt.date(2024, 3, 1))
    out = dashboard.running_rate_frame(src, rp, rp.shift(-5)).toPandas().sort_values(["Org_Code", "Indicator", "RPStartDate"])
    for _, g in out.groupby(["Org_Code", "Indicator"]):
        assert list(g["running_numerator"]) == list(g["numerator"].cumsum())
        assert list(g["running_denominator"]) == list(g["denominator"].cumsum())


def test_field_profile_classifies_odd_values(spark):
    # Made-up rows: padded and lower-case codes, a placeholder, junk and blanks.
    rows = [(1, " 01 "), (2, "xx"), (3, "4"), (4, "7"), (5, None), (6, "  ")]
    df = spark.createDataFrame(rows, "MSD401_ID long, FetusPresentation string").withColumn("OrgCodeProvider", F.lit("R1"))
    prof = quality.field_profile(df, "babies", ["OrgCodeProvider"]).where(F.col("field") == "FetusPresentation").collect()[0]
    assert (prof.denominator, prof.missing, prof.default, prof.invalid) == (6, 2, 1, 1)


def test_cqim_breastfeeding_recording_matches_brute_force(spark, sf001):
    """CQIMDQ08: distinct babies with a first-feed code 01-03 over babies born in the month, per merged provider."""
    src = Sources(spark, sf001)
    rp = Period(dt.date(2024, 3, 1))
    facts = cqim.Facts(src, rp)
    got = cqim.dq_measure_counts(facts).where(F.col("Indicator") == "CQIMDQ08").select("Org_Code", "numerator", "denominator").toPandas()
    con = duckdb.connect()
    for t in ("submissions", "babies", "org_links"):
        con.execute(f"create view {t} as select * from read_parquet('{sf001}/{t}.parquet')")
    want = con.execute(
        """
        with header as (
          select distinct s.OrgCodeProvider, coalesce(l.REL_FROM_ORG_CODE, s.OrgCodeProvider) as merged
          from submissions s
          left join org_links l on l.REL_TO_ORG_CODE = s.OrgCodeProvider and l.REL_TYPE_CODE = 'P'
            and l.REL_OPEN_DATE < date '2024-03-31' and (l.REL_CLOSE_DATE is null or l.REL_CLOSE_DATE >= date '2024-03-31')
          where s.RPStartDate = date '2024-03-01')
        select h.merged as Org_Code,
               count(distinct case when b.BabyFirstFeedIndCode in ('01','02','03') then b.Person_ID_Baby end) as numerator,
               count(distinct b.Person_ID_Baby) as denominator
        from babies b join header h on b.OrgCodeProvider = h.OrgCodeProvider
        where b.RPStartDate = date '2024-03-01' and b.PersonBirthDateBaby between date '2024-03-01' and date '2024-03-31'
        group by h.merged
        """
    ).df()
    merged = got.merge(want, on="Org_Code", how="left", suffixes=("", "_sql")).fillna(0)
    assert (merged["numerator"] == merged["numerator_sql"]).all()
    assert (merged["denominator"] == merged["denominator_sql"]).all()
    assert len(want) > 0 and set(want["Org_Code"]) <= set(got["Org_Code"])
    assert isinstance(merged, pd.DataFrame)


def test_cqim_counts_do_not_depend_on_the_windows_planned_together(spark, sf001):
    """Lookups built for one window give the same DQ counts as lookups shared by all windows."""
    from natalstat.functions.periods import resolve_period

    src = Sources(spark, sf001)
    rp = resolve_period(spark, sf001, None)
    names = frozenset({"CQIMDQ11", "CQIMDQ12", "CQIMDQ15", "CQIMDQ20", "CQIMDQ37"})
    cols = ["Org_Code", "Indicator", "numerator", "denominator"]
    shared = cqim.dq_measure_counts(cqim.Facts(src, rp), names).select(*cols).toPandas()
    parts = []
    for window in ((3, 3), (2, 3)):
        specs = frozenset(s.name for s in cqim.dq_specs() if s.name in names and (s.back, s.length) == window)
        parts.append(cqim.dq_measure_counts(cqim.Facts(src, rp, windows=(window,)), specs).select(*cols).toPandas())
    alone = pd.concat(parts)
    key = ["Org_Code", "Indicator"]
    a = shared.sort_values(key).reset_index(drop=True)
    b = alone.sort_values(key).reset_index(drop=True)
    assert len(a) > 0 and a.numerator.sum() > 0
    pd.testing.assert_frame_equal(a, b, check_dtype=False)


def test_breakdown_counts_categories_with_zero_fill_and_extra_levels(spark, scratch):
    # Made-up babies: M1 has twins (two rows, one unit), M3 has no sex recorded, R2 submits but has no births.
    babies = [
        record("MSD401_ID", 1, sub=1, org="R1", mother="M1", UniqPregID="P1", Person_ID_Baby="B1", PersonPhenSex="1"),
        record("MSD401_ID", 2, sub=1, org="R1", mother="M1", UniqPregID="P1", Person_ID_Baby="B2", PersonPhenSex="1"),
        record("MSD401_ID", 3, sub=1, org="R1", mother="M2", UniqPregID="P2", Person_ID_Baby="B3", PersonPhenSex="2"),
        record("MSD401_ID", 4, sub=1, org="R1", mother="M3", UniqPregID="P3", Person_ID_Baby="B4", PersonPhenSex=None),
    ]
    mothers = [
        record("MSD001_ID", 1, sub=1, org="R1", mother="M1", LAD_UAMother="E1"),
        record("MSD001_ID", 2, sub=1, org="R1", mother="M2", LAD_UAMother="E1"),
        record("MSD001_ID", 3, sub=1, org="R1", mother="M3", LAD_UAMother="E2"),
    ]
    tables = {"submissions": [submission(1, "R1"), submission(2, "R2")], "babies": babies, "mothers": mothers}
    src = Sources(spark, write_tables(spark, scratch, tables))
    cohort = src.babies.join(src.mothers.select("Person_ID_Mother", "LAD_UAMother"), "Person_ID_Mother")
    out = measures.publish_breakdown(
        src, PERIOD, "Births_By_Sex", cohort, F.col("PersonPhenSex"), ["Person_ID_Mother", "UniqPregID"],
        categories=["1", "2", "9"], extra_levels=[("Local Authority", F.col("LAD_UAMother"))],
    ).collect()
    got = {(r.Org_Level, r.Org_Code, r.Category): r.units for r in out}
    assert got[("Provider", "R1", "1")] == 1 and got[("Provider", "R1", "2")] == 1
    assert got[("Provider", "R1", "Unknown")] == 1 and got[("Provider", "R1", "9")] == 0
    assert all(got[("Provider", "R2", c)] == 0 for c in ("1", "2", "9"))
    assert got[("National", "ALL", "1")] == 1
    assert got[("Local Authority", "E1", "1")] == 1 and got[("Local Authority", "E2", "Unknown")] == 1
    assert ("Local Authority", "E2", "1") not in got


def test_cephalic_breakdown_agrees_with_the_rate(spark, sf001):
    """Per provider, the method groups add up to the rate's denominator and spontaneous equals its numerator."""
    from natalstat.functions.periods import resolve_period

    src = Sources(spark, sf001)
    rp = resolve_period(spark, sf001, None)
    rate_rows = measures.spontaneous_cephalic_frame(src, rp).where(F.col("Org_Level") == "Provider").collect()
    parts = measures.spontaneous_cephalic_breakdown_frame(src, rp).where(F.col("Org_Level") == "Provider").collect()
    totals, spontaneous = {}, {}
    for r in parts:
        totals[r.Org_Code] = totals.get(r.Org_Code, 0) + r.units
        if r.Category == "Spontaneous":
            spontaneous[r.Org_Code] = r.units
    assert sum(totals.values()) > 0
    for r in rate_rows:
        assert totals.get(r.Org_Code, 0) == r.denominator, r.Org_Code
        assert spontaneous.get(r.Org_Code, 0) == r.numerator, r.Org_Code


def test_induction_rolls_up_passing_providers_only(spark, sf001):
    """The national row adds the counts of providers that pass their gate, and no others."""
    from natalstat.functions.periods import resolve_period

    rp = resolve_period(spark, sf001, None)
    out = measures.induction_frame(Sources(spark, sf001), rp).toPandas()
    providers = out[out.Org_Level == "Provider"]
    national = out[out.Org_Level == "National"].iloc[0]
    passing = providers[providers.Result == "Pass"]
    assert set(providers.Result) <= {"Pass", "Fail"}
    assert (providers.Result == "Pass").equals(providers.rate.fillna(0) > 5)
    assert national.numerator == passing.numerator.sum()
    assert national.denominator == passing.denominator.sum()
