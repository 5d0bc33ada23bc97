"""Roll-ups of trusts in several systems, equity breakdowns, and the monthly series of clinical rates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from natalstat.functions.periods import Period
from natalstat.operators import rollups
from natalstat.plans import continuity, counts, cqim, dashboard, measures, series
from natalstat.sources.tables import Sources
from tests.tables import RP, d, record, submission, write_tables

PERIOD = Period(RP)


def _organisations():
    """Made-up organisations: trust T1 lies in systems L1 and L2 of one region, T2 in L2 alone."""
    kinds = {"S1": "TS", "S2": "TS", "T1": "TR", "T2": "TR", "L1": "ST", "L2": "ST", "N1": "CE"}
    day = d("2020-01-01")
    units = [dict(ORG_CODE=c, ORG_TYPE_CODE=k, NAME=c, BUSINESS_START_DATE=day, ORG_OPEN_DATE=day) for c, k in kinds.items()]
    edges = [("S1", "T1", "RE6"), ("S2", "T2", "RE6"), ("T1", "L1", "RE4"), ("T1", "L2", "RE4"), ("T2", "L2", "RE4"), ("L1", "N1", "RE2"), ("L2", "N1", "RE2")]
    links = [
        dict(REL_FROM_ORG_CODE=a, REL_TO_ORG_CODE=b, REL_FROM_ORG_TYPE_CODE=kinds[a], REL_TO_ORG_TYPE_CODE=kinds[b], REL_TYPE_CODE=t, REL_IS_CURRENT=1, REL_OPEN_DATE=day)
        for a, b, t in edges
    ]
    return {"org_units": units, "org_links": links}


def test_trust_in_two_systems_counts_in_both_and_once_elsewhere(spark, scratch):
    src = Sources(spark, write_tables(spark, scratch, _organisations()))
    provider_counts = spark.createDataFrame([("T1", "A", 3), ("T2", "A", 4), ("T9", "A", 1)], "Org_Code string, Indicator string, n long")
    rows = rollups.add_up(provider_counts, rollups.parents(src, PERIOD), ["Indicator"], ["n"]).collect()
    got = {(r.Org_Level, r.Org_Code): r.n for r in rows}
    assert (got["Local Maternity System", "L1"], got["Local Maternity System", "L2"]) == (3, 7)
    assert (got["NHS England (Region)", "N1"], got["National", "ALL"]) == (7, 8)


def test_births_in_two_systems_keep_the_national_count_and_mean(spark, scratch):
    births = [(1, "T1", 20), (2, "T1", 20), (3, "T2", 50)]
    bookings = [
        record("MSD101_ID", i, sub=1 if org == "T1" else 2, org=org, mother=f"M{i}", UniqPregID=f"P{i}", AntenatalAppDate=d("2023-06-05"), AgeAtBookingMother=age)
        for i, org, age in births
    ]
    mothers = [record("MSD001_ID", i, sub=1 if org == "T1" else 2, org=org, mother=f"M{i}") for i, org, _ in births]
    tables = _organisations() | {"submissions": [submission(1, "T1"), submission(2, "T2")], "bookings": bookings, "mothers": mothers}
    rows = counts.booking_counts(spark, write_tables(spark, scratch, tables), RP).collect()
    got = {(r.Dimension, r.Org_Code): r.Value for r in rows if r.Dimension in ("TotalBookings", "AgeAtBookingMotherAvg")}
    assert [got["TotalBookings", c] for c in ("L1", "L2", "N1", "ALL")] == [2, 3, 3, 3]
    assert [got["AgeAtBookingMotherAvg", c] for c in ("L1", "L2", "ALL")] == [20, 30, 30]


def test_equity_breakdown_has_every_category_at_every_level(spark, scratch):
    src = Sources(spark, write_tables(spark, scratch, _organisations()))
    people = [("T1", "M1", True, "White", "02"), ("T1", "M2", False, "White", "Missing_Unknown"), ("T1", "M2", True, "White", "Missing_Unknown"), ("T2", "M3", True, "BAME", "02")]
    rows = spark.createDataFrame([("Rate", *p) for p in people], "Indicator string, merged_provider string, mother string, yes boolean, ethnic_group string, deprivation string")
    passing = spark.createDataFrame([("T1", "Rate")], "Org_Code string, Indicator string")
    out = rollups.equity_counts(rows, rollups.parents(src, PERIOD), passing, ["mother"]).collect()
    got = {(r.Org_Code, r.Indicator): (r.numerator, r.denominator) for r in out}
    places = {r.Org_Code for r in out}
    assert places >= {"T1", "T2", "L1", "L2", "N1", "ALL"} and len(out) == 15 * len(places)
    assert got["T1", "Rate_Ethnicity_White"] == got["ALL", "Rate_Ethnicity_White"] == got["L2", "Rate_Ethnicity_White"] == (2, 2)
    assert got["T2", "Rate_IMD_02"] == (1, 1) and got["ALL", "Rate_IMD_02"] == (1, 1) and got["N1", "Rate_Ethnicity_BAME"] == (0, 0)


def test_deprivation_comes_from_the_latest_row_at_the_merged_provider(spark, scratch):
    mothers = [record("MSD001_ID", i, mother=m, rn=i, EthnicCategoryMother=e, Rank_IMD_Decile_2015=decile) for i, (m, e, decile) in enumerate([("M1", "A", "3"), ("M1", "D", "10"), ("M2", "Z", "0")])]
    src = Sources(spark, write_tables(spark, scratch, {"mothers": mothers}))
    cohort = spark.createDataFrame([("M1", "R1"), ("M2", "R1"), ("M3", "R1")], "Person_ID_Mother string, merged_provider string")
    got = {r.Person_ID_Mother: (r.ethnic_group, r.deprivation) for r in continuity.with_demographics(src, PERIOD, cohort).collect()}
    unknown = ("Missing_Unknown", "Missing_Unknown")
    assert got == {"M1": ("BAME", "10_Least_deprived"), "M2": unknown, "M3": unknown}


@pytest.mark.parametrize("month", ["2023-01-01", "2024-03-01"])
def test_series_equals_the_single_month_rates(spark, sf001, month):
    src, rp = Sources(spark, sf001), Period.of(month)
    singles = cqim._count_specs(cqim.Facts(src, rp), [r.spec for r in cqim.rate_specs()]).collect()
    want = {(r.merged_provider, r.Indicator): (r.numerator, r.denominator) for r in singles if r.numerator or r.denominator}
    rows = series.rate_series(src, rp.shift(-2), rp).where(F.col("RPStartDate") == F.lit(rp.start)).collect()
    assert {(r.Org_Code, r.Indicator): (r.numerator, r.denominator) for r in rows if r.numerator or r.denominator} == want
    assert len({r.Indicator for r in rows}) == 12 and len(want) > 50


def test_running_rate_expands_over_all_indicators(spark, sf001):
    rows = dashboard.running_rate_since(spark, sf001, "2023-06-01", "2023-04-01").where("Org_Code = 'ZT001'").collect()
    for name in {r.Indicator for r in rows}:
        own = sorted((r for r in rows if r.Indicator == name), key=lambda r: r.RPStartDate)
        assert [r.running_numerator for r in own] == [sum(x.numerator for x in own[: k + 1]) for k in range(len(own))]
    assert len(rows) == 3 * 12


def test_bmi_series_equals_the_months_alone(spark, sf001):
    src, months = Sources(spark, sf001), [Period.of("2022-11-01"), Period.of("2023-12-01")]
    columns = ["Org_Level", "Org_Code", "Indicator", "numerator", "denominator"]
    rows = measures.bmi_series(src, months).collect()
    assert {r.RPStartDate for r in rows} == {m.start for m in months}
    for month in months:
        alone = measures.bmi_completeness_frame(src, month).select(*columns, "Result").collect()
        spread = measures.bmi_distribution_frame(src, month).select(*columns).where("Org_Code is not null").collect()
        want = {tuple(r) for r in alone if r.Org_Code} | {(*r, None) for r in spread}
        assert {tuple(r[c] for c in [*columns, "Result"]) for r in rows if r.RPStartDate == month.start} == want
