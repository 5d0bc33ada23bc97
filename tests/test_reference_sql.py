"""Each plan returns exactly what its reference SQL states, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from natalstat.plans import births, counts, measures, organisations, pregnancies, readings, submissions
from natalstat.plans.common import reference_sql
from tests.oracle import assert_same, run_sql

PLANS = {
    "birth_modes": births.birth_modes,
    "sbl_preterm_births": births.sbl_preterm_births,
    "latest_submissions": organisations.latest_submissions,
    "successor_closure": organisations.successor_closure,
    "org_hierarchy": organisations.org_hierarchy,
    "hierarchy_duplicate_check": organisations.hierarchy_duplicate_check,
    "peer_group_asof": organisations.peer_group_asof,
    "org_names": organisations.org_names,
    "expected_deliveries": organisations.expected_deliveries,
    "submission_coverage": organisations.submission_coverage,
    "table_submission_flags": submissions.table_submission_flags,
    "field_missing_profile": submissions.field_missing_profile,
    "submission_intake": submissions.submission_intake,
    "provider_activity": submissions.provider_activity,
    "care_plan_counts": submissions.care_plan_counts,
    "milestone_cohort": pregnancies.milestone_cohort,
    "care_plan_asof": pregnancies.care_plan_asof,
    "ethnic_group_latest": pregnancies.ethnic_group_latest,
    "co_readings": readings.co_readings,
    "co_reading_near_booking": readings.co_reading_near_booking,
    "sbl_co_at_booking": readings.sbl_co_at_booking,
    "sbl_co_at_36_weeks": readings.sbl_co_at_36_weeks,
    "bmi_at_contact": readings.bmi_at_contact,
    "bookings_by_commissioner": counts.bookings_by_commissioner,
    "term_birth_bands": counts.term_birth_bands,
    "pre_eclampsia_risk_factors": measures.pre_eclampsia_risk_factors,
}


@pytest.mark.parametrize("name", sorted(PLANS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_plan_matches_reference_sql(spark, request, name, folder):
    source = request.getfixturevalue(folder)
    got = PLANS[name](spark, source)
    want = run_sql(source, reference_sql(name))
    assert_same(got, want)
