"""Registers, comparisons and stored series on rows made up for the tests."""

from __future__ import annotations

from natalstat.functions.periods import Period
from natalstat.plans import measures, quality, registers
from natalstat.sources import stores
from natalstat.sources.tables import Sources
from tests.tables import RP, d, record, submission, write_tables

MAY = d("2023-05-01")


def _booking(i: int, **extra) -> dict:
    return record("MSD101_ID", i, **({"UniqPregID": "P1"} | extra))


def test_register_follows_a_pregnancy_to_its_next_provider(spark, scratch):
    folder = write_tables(spark, scratch, {
        "submissions": [submission(1, "R1", MAY), submission(2, "R1", MAY), submission(3, "R2")],
        "bookings": [
            _booking(1, sub=1, RPStartDate=MAY, OrgCodeProvider="old"),  # replaced by submission 2
            _booking(2, sub=2, RPStartDate=MAY, AntenatalAppDate=d("2023-05-02")),
            _booking(3, sub=3, org="R2"),
        ],
        "babies": [record("MSD401_ID", k, sub=3, org="R2", UniqPregID="P1", Person_ID_Baby=f"B{k}", PersonBirthDateBaby=day)
                   for k, day in ((1, None), (2, d("2023-06-09")))],
    })
    (row,) = registers.pregnancy_register(spark, folder).collect()
    assert (row.first_provider, row.last_provider, row.months, row.booking_date) == ("R1", "R2", 2, None)
    assert (row.birth_date, row.babies) == (d("2023-06-09"), 2)


def test_resubmissions_are_compared_with_what_they_replace(spark, scratch):
    rows = [(1, 1, "5"), (2, 1, "5"), (3, 1, None), (4, 2, "5"), (5, 2, "6"), (6, 3, "6"), (7, 3, "5")]
    folder = write_tables(spark, scratch, {
        "submissions": [submission(k) for k in (1, 2, 3)] + [submission(4, "R2")],
        "contacts": [record("MSD201_ID", i, sub=s, rn=i, UniqPregID="P1", AttendCode=code) for i, s, code in rows],
    })
    out = registers.resubmission_changes(spark, folder).collect()
    assert len(out) == 16
    got = {r.new_submission: (r.old_submission, r.old_rows, r.new_rows, r.removed, r.added, r.identical) for r in out if r.source_table == "contacts"}
    assert got == {2: (1, 3, 2, 1, 1, False), 3: (2, 2, 2, 0, 0, True)}
    assert all(r.identical for r in out if r.source_table != "contacts")


def test_a_column_is_added_to_a_stored_series_once(spark, scratch):
    folder = write_tables(spark, f"{scratch}/tables", {
        "submissions": [submission(1, "R1", MAY), submission(2)],
        "bookings": [_booking(1, sub=2), _booking(2, sub=2, mother="M2"), _booking(3, sub=2, mother="M2")],
    })
    series, path = registers.women_booked_series(Sources(spark, folder)), f"{scratch}/series"
    registers.extend_series(series, path, Period(RP))
    want = [(MAY, "R1", 0, None), (RP, "R1", 2, 5)]
    read = lambda: sorted(tuple(r) for r in stores.read_series(spark, path).select("RPStartDate", "OrgCodeProvider", "women", "women_rounded").collect())
    assert read() == want
    stores.add_column(spark, path, "women_rounded", "long")
    stores.store_months(stores.read_series(spark, path).where("women_rounded is not null").checkpoint(), path)
    assert read() == want


def test_codes_differ_by_more_than_case_and_padding(spark, scratch):
    codes = ["a1", " A1 ", "A1", "b", " ", None]
    folder = write_tables(spark, scratch, {
        "baby_activities": [record("MSD405_ID", i, UniqPregID=f"P{i}", ObsCode=c) for i, c in enumerate(codes)],
    })
    got = {r.code: (r["rows"], r.pregnancies, r.spellings) for r in registers.clinical_code_inventory(spark, folder).collect()}
    assert got == {"A1": (3, 3, 3), "B": (1, 1, 1)}


def test_warnings_of_rejected_rows_do_not_count(spark, scratch):
    message = lambda i, row, action: {"LogID": i, "UniqSubmissionID": 1, "TableName": "MSD001", "RowIndex": row, "Code": "MSDDEF3",
                                      "Message": "Warning : M001020 is not a listed value.", "Action": action}
    folder = write_tables(spark, scratch, {
        "submissions": [submission(1)],
        "validation_log": [message(1, 1, "warn"), message(2, 2, "warn"), message(3, 2, "reject_record"), message(4, 3, None)],
        "reference_lists": [{"ListName": "data_dictionary", "Code": "M001020", "Item": "MSD001", "Name": "EthnicCategoryMother"}],
    })
    (row,) = quality.dq_invalid_warnings(spark, folder, RP).collect()
    assert (row.field, row.invalid) == ("EthnicCategoryMother", 1)


def test_smoking_evidence_counts_near_booking_and_36_weeks_only(spark, scratch):
    booked, due = d("2023-05-01"), d("2023-05-20")
    mothers = {"M1": None, "M2": d("2023-05-22"), "M3": d("2023-05-10")}  # the day of a smoker finding
    tables = {"submissions": [submission(1)], "bookings": [], "labour_activities": []}
    for k, (mother, smoked) in enumerate(mothers.items()):
        own = {"mother": mother, "UniqPregID": mother}
        tables["bookings"].append(record("MSD101_ID", k, **own, RPStartDate=MAY, AntenatalAppDate=booked, GestAgeBooking=233))
        readings = [dict(ClinInterDateMother=day, ObsCode="251900003", ObsValue="1", UCUMUnit="ppm") for day in (booked, due)]
        findings = [dict(ClinInterDateMother=smoked, FindingCode="77176002")] if smoked else []
        tables["labour_activities"] += [record("MSD302_ID", 10 * k + n, **own, **x) for n, x in enumerate(readings + findings)]
    out = measures.smokefree_pregnancy(spark, write_tables(spark, scratch, tables), RP).collect()
    assert next((r.numerator, r.denominator) for r in out if r.Org_Code == "ALL") == (2, 3)
