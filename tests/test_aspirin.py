"""Aspirin eligibility on built rows: cohort entry, risk score parts and the day-112 booking rule."""

from __future__ import annotations

from natalstat.functions.periods import Period
from natalstat.plans import measures
from natalstat.sources.tables import Sources
from tests.tables import RP, d, record, submission, write_tables

PERIOD = Period(RP)


def _booking(i, mother, preg, app, gest, rn=1, sub=1, **extra):
    return record("MSD101_ID", i, sub=sub, mother=mother, rn=rn, UniqPregID=preg, AntenatalAppDate=d(app), GestAgeBooking=gest, **extra)


def _bmi_contact(i, mother, preg, when, value, sub=1):
    contact = record("MSD201_ID", i, sub=sub, mother=mother, UniqPregID=preg, CareConID=f"C{i}", CContactDate=d(when))
    activity = record(
        "MSD202_ID", i, sub=sub, mother=mother, UniqPregID=preg, CareConID=f"C{i}", CareActIDMother=f"A{i}",
        ObsCode="60621009", ObsValue=value, UCUMUnit="kg/m2",
    )
    return contact, activity


def test_aspirin_scores_and_numerator(spark, scratch):
    # Made-up pregnancies. Gestation on 1 June = GestAgeBooking + days since the appointment.
    bookings = [
        # P1: first birth and 43 at the due date (score 2), booked at 100 days; a second record repeats it.
        _booking(1, "M1", "P1", "2023-05-20", 100, PreviousLiveBirths=0, PreviousStillBirths=0, EDDAgreed=d("2023-11-01")),
        _booking(2, "M1", "P1", "2023-05-20", 100, rn=2, PreviousLiveBirths=0, PreviousStillBirths=0, EDDAgreed=d("2023-11-01")),
        # P2: score 2 but booked at 115 days, so only in the denominator.
        _booking(3, "M2", "P2", "2023-06-05", 115, PreviousLiveBirths=0, PreviousStillBirths=0, EDDAgreed=d("2023-11-10")),
        # P3: first birth only (score 1); a BMI reading ten days after booking does not count.
        _booking(4, "M3", "P3", "2023-05-25", 105, PreviousLiveBirths=0, PreviousStillBirths=0, EDDAgreed=d("2023-11-20")),
        # P4: BMI 36 three days after booking and 41 at the due date (score 2).
        _booking(5, "M4", "P4", "2023-05-26", 106, PreviousLiveBirths=2, PreviousStillBirths=0, EDDAgreed=d("2023-11-15")),
        # P5: discharged before the month starts, so outside the cohort.
        _booking(6, "M5", "P5", "2023-05-20", 100, PreviousLiveBirths=0, PreviousStillBirths=0, DischargeDateMatService=d("2023-05-25")),
        # P6: unknown previous births (null sum), young mother: score 0.
        _booking(7, "M6", "P6", "2023-05-22", 104, PreviousLiveBirths=None, PreviousStillBirths=0, EDDAgreed=d("2023-11-25")),
        # P7: reaches day 119 before the month (gestation 130 on 1 June).
        _booking(8, "M7", "P7", "2023-05-01", 99, PreviousLiveBirths=0, PreviousStillBirths=0),
        # P8: at provider R2, score 0, so R2 fails and stays out of the roll-ups.
        record("MSD101_ID", 9, sub=2, org="R2", mother="M8", UniqPregID="P8", AntenatalAppDate=d("2023-05-22"), GestAgeBooking=104,
               PreviousLiveBirths=1, PreviousStillBirths=0, EDDAgreed=d("2023-11-25")),
    ]
    born = {"M1": "1980-01-01", "M2": "1980-01-01", "M3": "1995-01-01", "M4": "1982-06-01", "M5": "1980-01-01", "M6": "1999-12-31", "M7": "1990-01-01"}
    mothers = [record("MSD001_ID", i, mother=m, PersonBirthDateMother=d(b)) for i, (m, b) in enumerate(born.items(), 1)]
    c1, a1 = _bmi_contact(1, "M3", "P3", "2023-06-04", "38")
    c2, a2 = _bmi_contact(2, "M4", "P4", "2023-05-29", "36.0")
    c3, a3 = _bmi_contact(3, "M6", "P6", "2023-05-22", "n/a")
    tables = {
        "submissions": [submission(1, "R1"), submission(2, "R2")],
        "bookings": bookings,
        "mothers": mothers,
        "contacts": [c1, c2, c3],
        "contact_activities": [a1, a2, a3],
    }
    src = Sources(spark, write_tables(spark, scratch, tables))
    cohort = measures.aspirin_cohort(src, PERIOD)
    assert sorted(r.UniqPregID for r in cohort.collect()) == ["P1", "P2", "P3", "P4", "P6", "P8"]
    scores = {r.UniqPregID: r.risk_score for r in measures.aspirin_scores(src, PERIOD, cohort).collect()}
    assert scores == {"P1": 2, "P2": 2, "P3": 1, "P4": 2, "P6": 0, "P8": 0}
    out = measures.aspirin_frame(src, PERIOD).collect()
    got = {(r.Org_Level, r.Org_Code): (r.numerator, r.denominator, r.Result) for r in out}
    assert got[("Provider", "R1")] == (2, 5, "Pass")
    assert got[("Provider", "R2")] == (0, 1, "Fail")
    # Roll-ups count passing providers only.
    assert got[("National", "ALL")][:2] == (2, 5)


def test_every_kind_of_risk_factor_counts_once(spark, scratch):
    # Made-up codes and pregnancies; D1 is listed as a diagnosis only, H1 as history only.
    listed = [("D1", "Chronic disease", "MSD106", 2.0), ("D1", "Second area", "MSD106", 2.0), ("H1", "Hypertension before", "MSD107", 2.0), ("F1", "Family history", "MSD108", 1.0)]
    lists = [dict(ListName="risk_factor_codes", Code=c, Item=i, Text=t, Number=n) for c, i, t, n in listed]
    evidence = {
        "P1": dict(SourceTable="MSD106", Diag="D1"),
        "P2": dict(SourceTable="MSD107", PrevDiag="H1"),
        "P3": dict(SourceTable="MSD108", Situation="F1"),
        "P4": dict(SourceTable="MSD103", NoFetusesDatingUltrasound=2),
        "P5": dict(SourceTable="MSD106", Diag="408512008", DiagDate=d("2023-05-26")),
        "P6": dict(SourceTable="MSD107", PrevDiag="D1"),
        "P7": dict(SourceTable="MSD106", Diag="408512008", DiagDate=d("2023-05-27")),
        "P8": dict(SourceTable="MSD106", Diag="D1 "),
    }
    bookings = [_booking(i, f"M{p}", p, "2023-05-20", 100, PreviousLiveBirths=1, PreviousStillBirths=0) for i, p in enumerate(evidence, 1)]
    records = [record("MotherRecord_ID", 10 * i + k, mother=f"M{p}", UniqPregID=p, **row) for i, (p, row) in enumerate(evidence.items()) for k in (0, 1)]
    contact = record("MSD201_ID", 1, mother="MP8", UniqPregID="P8", CareConID="C", CContactDate=d("2023-05-14"))
    finding = record("MSD202_ID", 1, mother="MP8", UniqPregID="P8", CareConID="C", CareActIDMother="A", FindingCode="408512008")
    tables = {"submissions": [submission(1)], "bookings": bookings, "mother_records": records, "reference_lists": lists, "contacts": [contact], "contact_activities": [finding]}
    folder = write_tables(spark, scratch, tables)
    rows = measures.pre_eclampsia_risk_factors(spark, folder, RP).collect()
    assert sorted((r.UniqPregID, r.factor, r.weight) for r in rows) == [
        ("P1", "Chronic disease", 2), ("P1", "Second area", 2), ("P2", "Hypertension before", 2), ("P3", "Family history", 1),
        ("P4", "Multiple pregnancy", 1), ("P5", "BMI 35 or over", 1), ("P8", "BMI 35 or over", 1),
    ]
    src = Sources(spark, folder)
    scores = {r.UniqPregID: r.risk_score for r in measures.aspirin_scores(src, PERIOD, measures.aspirin_cohort(src, PERIOD)).collect()}
    assert scores == {"P1": 4, "P2": 2, "P3": 1, "P4": 1, "P5": 1, "P6": 0, "P7": 0, "P8": 1}


def test_highest_bmi_band_of_any_evidence_wins(spark, scratch):
    # Made-up pregnancies that reach day 105 on 15 June: a reading of 27, a finding and a diagnosis.
    bookings = [_booking(i, f"M{i}", f"P{i}", "2023-05-21", 80) for i in range(1, 6)]
    contacts, activities = zip(*(_bmi_contact(i, f"M{i}", f"P{i}", "2023-06-10", "27") for i in range(1, 5)), strict=True)
    late = record("MSD201_ID", 9, mother="M3", UniqPregID="P3", CareConID="C9", CContactDate=d("2023-06-20"))
    findings = [
        record("MSD202_ID", 20 + i, mother=f"M{i}", UniqPregID=f"P{i}", CareConID=c, CareActIDMother=f"B{i}", FindingCode=code)
        for i, c, code in ((1, "C1", "162864005"), (2, "C2", "412768003"), (3, "C9", "408512008"))
    ]
    diagnosis = record("MotherRecord_ID", 1, mother="M4", UniqPregID="P4", SourceTable="MSD106", Diag="408512008", DiagDate=d("2023-06-01"))
    tables = {"submissions": [submission(1)], "bookings": bookings, "contacts": [*contacts, late], "contact_activities": [*activities, *findings], "mother_records": [diagnosis]}
    bands = measures.bmi_band_frame(Sources(spark, write_tables(spark, scratch, tables)), PERIOD).collect()
    assert {r.UniqPregID: r.bmi_band for r in bands} == {"P1": "30 to 39.9", "P2": "25 to 29.9", "P3": "25 to 29.9", "P4": "40 or more", "P5": None}
