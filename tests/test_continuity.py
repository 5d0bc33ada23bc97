"""Continuity of carer and care plans on made-up pregnancies, with numbers worked out by hand."""

from __future__ import annotations

from datetime import timedelta

from natalstat.functions.periods import Period
from natalstat.plans import continuity
from natalstat.sources.tables import Sources
from tests.tables import RP, d, record, submission, write_tables

PERIOD = Period(RP)
FEBRUARY = d("2023-02-01")


def _pregnancy(i, month, day=203, discharged=None):
    """A pregnancy booked at 80 days that reaches gestation ``day`` on the 15th of the month."""
    booked = month.replace(day=15) - timedelta(days=day - 80)
    return record(
        "MSD101_ID", i, mother=f"M{i}", rn=i, sub=1 if month == RP else 2, RPStartDate=month, UniqPregID=f"P{i}",
        AntenatalAppDate=booked, GestAgeBooking=80, DischargeDateMatService=discharged,
    )


def _plan(i, month, answer="Y", carer="C", team="T", kind="05", column="ContCarePathInd", when=None):
    values = {column: answer, "CarePlanType": kind, "CareProfLID": carer, "TeamLocalID": team, "CarePlanDate": when or month}
    return record("MSD102_ID", 10 * i + int(kind), mother=f"M{i}", rn=i, sub=1 if month == RP else 2, RPStartDate=month, UniqPregID=f"P{i}", **values)


def test_continuity_counts_by_hand(spark, scratch):
    ends = d("2023-06-10")
    bookings = [_pregnancy(i, RP) for i in (1, 2, 3, 4)] + [_pregnancy(i, FEBRUARY) for i in (5, 6, 7)]
    # The discharge of the earlier pregnancies is reported in June.
    bookings += [record("MSD101_ID", 90 + i, mother=f"M{i}", rn=90 + i, UniqPregID=f"P{i}", AntenatalAppDate=d("2022-11-01"), DischargeDateMatService=ends) for i in (5, 6)]
    plans = [_plan(1, RP), _plan(2, RP, carer=None), _plan(3, RP, answer="N")] + [_plan(i, FEBRUARY) for i in (5, 6)]
    contacts, activities = [], []
    # P5 met its carer at three of three attended contacts, P6 at one of two; its third has no activity.
    for i, carers in ((5, ["C", "C", "C"]), (6, ["C", "X", None])):
        for k, carer in enumerate(carers):
            head = dict(mother=f"M{i}", rn=i, UniqPregID=f"P{i}", CareConID=f"K{i}{k}")
            contacts.append(record("MSD201_ID", 10 * i + k, **head, CContactDate=d(f"2023-03-0{k + 1}"), AttendCode="5" if carer else "3"))
            if carer:
                activities.append(record("MSD202_ID", 10 * i + k, **head, CareActIDMother=f"A{i}{k}", CareProfLID=carer, TeamLocalID="Z"))
    # An attended contact of P5 without any activity: no professional is known.
    contacts.append(record("MSD201_ID", 59, mother="M5", rn=5, UniqPregID="P5", CareConID="K59", CContactDate=d("2023-03-09"), AttendCode="5"))
    labour = record("MSD301_ID", 6, mother="M6", rn=6, UniqPregID="P6", LabourDeliveryID="L6")
    tables = {
        "submissions": [submission(1), submission(2, start=FEBRUARY)], "bookings": bookings, "care_plans": plans,
        "contacts": contacts, "contact_activities": activities, "labours": [labour],
    }
    src = Sources(spark, write_tables(spark, scratch, tables))
    counts, pregnancies = continuity.continuity_counts(src, PERIOD)
    got = {r.Indicator: (r.numerator, r.denominator) for r in counts.collect()}
    assert got == {
        "COCDQ04": (3, 4),  # pregnancies at 28 weeks in June with an answer
        "COCDQ05": (1, 2),  # of those answering yes, carer and team named
        "COC_by_28weeks": (1, 4),
        "COCDQ06": (2, 2),  # placed in February, discharged after the plan
        "COCDQ07": (2, 2),  # with three contacts or more
        "COCDQ08": (5, 7),  # contacts attended with a professional named
        "COCDQ09": (0, 1),  # P6's labour names nobody
        "COC_Receiving_Ongoing": (1, 3),  # P5
    }
    rows = {(r.Indicator, r.Currency): r.Value for r in continuity.continuity_frame(src, PERIOD).collect() if r.Org_Level == "Provider"}
    assert rows["COCDQ09", "Result"] == "Fail" and rows["COCDQ04", "Result"] == "Pass"
    # A failed measure withholds the rate and its breakdowns; the other rate appears.
    assert rows["COC_Receiving_Ongoing", "Rate"] == rows["COC_Receiving_Ongoing_IMD_02", "Rate"] == "Low DQ"
    assert rows["COC_by_28weeks", "Rate"] == "100" and rows["COC_by_28weeks_Ethnicity_White", "Rate"] == "0"


def test_care_plans_by_hand(spark, scratch):
    # Days 245 and 259 are two weeks apart, so pregnancies 3, 4 and 5 pass both in June.
    bookings = [_pregnancy(i, RP, day) for i, day in ((1, 119), (2, 119), (3, 245), (4, 259), (5, 259))]
    answers = [(1, "05", "Y"), (2, "05", "N"), (3, "06", "Y"), (4, "05", "Y"), (4, "06", "Y"), (4, "07", "Y"), (5, "07", "Y")]
    plans = [_plan(i, RP, answer, kind=kind, column="MatPersCarePlanInd", when=d("2023-01-10") if i == 4 and kind != "07" else d("2023-06-01")) for i, kind, answer in answers]
    src = Sources(spark, write_tables(spark, scratch, {"submissions": [submission(1)], "bookings": bookings, "care_plans": plans}))
    rows = continuity.care_plan_milestone_rows(src, PERIOD).collect()
    got = {name: (sum(bool(r._yes) for r in rows if r.Indicator == name), sum(r.Indicator == name for r in rows)) for name in {r.Indicator for r in rows}}
    assert got == {"PCP_Antenatal": (1, 2), "PCP_Birth": (2, 3), "PCP_Postpartum": (2, 3), "PCP_All_Three": (1, 3)}
