"""Frames of a month's pregnancies that several counts read are built once and stored."""

from __future__ import annotations

import pytest

from natalstat.functions.periods import Period
from natalstat.plans import continuity, cqim, measures, readings
from natalstat.sources.tables import Sources
from tests.tables import RP, d, record, submission, write_tables


def _scans_of_records(df) -> int:
    """Scans of record tables in a plan; every one of them reads the pregnancy."""
    return sum("FileScan" in line and "UniqPregID" in line for line in df._jdf.queryExecution().executedPlan().toString().splitlines())


@pytest.fixture()
def src(spark, scratch):
    return Sources(spark, write_tables(spark, scratch, {"submissions": [submission(1)]}))


def test_measures_do_not_read_the_evidence_again(src):
    for frame in (measures.aspirin_frame, measures.bmi_completeness_frame, measures.bmi_distribution_frame):
        assert _scans_of_records(frame(src, Period(RP))) == 0


def test_continuity_breakdowns_do_not_read_the_contacts_again(src):
    assert _scans_of_records(continuity.continuity_counts(src, Period(RP))[1]) == 0


def test_bmi_of_contacts_reads_the_activities_once(src):
    assert _scans_of_records(readings.bmi_rows(src.contact_activities)) == 1


def test_bands_of_all_months_of_a_run_are_built_together(spark, scratch):
    may, june = Period(d("2023-05-01")), Period(RP)
    tables = {"submissions": [submission(1), submission(2, start=may.start)], "bookings": [], "contacts": [], "contact_activities": []}
    for i, (month, seen) in enumerate(((june, "2023-06-05"), (may, "2023-05-05"), (june, "2023-06-25")), 1):
        keys = {"mother": f"M{i}", "UniqPregID": f"P{i}", "RPStartDate": month.start}
        tables["bookings"].append(record("MSD101_ID", i, **keys, AntenatalAppDate=month.start, GestAgeBooking=90))
        tables["contacts"].append(record("MSD201_ID", i, **keys, CareConID=f"C{i}", CContactDate=d(seen)))
        tables["contact_activities"].append(record("MSD202_ID", i, **keys, CareConID=f"C{i}", ObsCode="60621009", ObsValue="27"))
    src = Sources(spark, write_tables(spark, scratch, tables), serves=(may, june))
    found = {m: measures._stored_bands(src, m) for m in (may, june)}
    assert [key for key in src._held if key[0] == "bmi_bands"] == [("bmi_bands", (may, june))]
    assert {(m, r.UniqPregID, r.bmi_band) for m in found for r in found[m].collect()} == {
        (june, "P1", "25 to 29.9"), (may, "P2", "25 to 29.9"), (june, "P3", None)
    }


def test_clinical_counts_are_read_from_one_store(src):
    facts = cqim.Facts(src, Period(RP))
    facts.count_all()
    assert _scans_of_records(cqim._count_specs(facts, [r.spec for r in cqim.rate_specs()])) == 0
    assert _scans_of_records(facts.frame("births", 2, 3)) == 2
