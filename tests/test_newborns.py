"""Newborn measures on rows made up for the tests."""

from __future__ import annotations

from natalstat.plans import newborns
from tests.tables import d, record, submission, write_tables

BORN = d("2023-06-10")


def _baby(i: int, days: int, **extra) -> dict:
    values = {"UniqPregID": f"P{i}", "Person_ID_Baby": f"B{i}", "LabourDeliveryID": f"L{i}", "PersonBirthDateBaby": BORN,
              "GestationLengthBirth": days, "PregOutcome": "01", "PersonPhenSex": "1"}
    return record("MSD401_ID", i, mother=f"M{i}", rn=i, **(values | extra))


def _seen(i: int, baby: int, code: str, value: str, unit: str | None = None, day=BORN) -> dict:
    return record("MSD405_ID", i, mother=f"M{baby}", rn=baby, UniqPregID=f"P{baby}", Person_ID_Baby=f"B{baby}", ClinInterDateBaby=day, ObsCode=code, ObsValue=value, UCUMUnit=unit)


def _tables() -> dict[str, list[dict]]:
    babies = [_baby(1, 282), _baby(2, 250), _baby(3, 290), _baby(4, 285, PersonPhenSex="2"), _baby(5, 281)]
    return {
        "submissions": [submission(1)],
        "babies": babies,
        "labours": [record("MSD301_ID", i, mother=f"M{i}", rn=i, UniqPregID=f"P{i}", LabourDeliveryID=f"L{i}", BirthsPerLabandDel=1 + (i == 5)) for i in range(1, 6)],
        "baby_activities": [
            _seen(1, 1, "301334000", "2"),  # a recorded centile outweighs a heavy weight
            _seen(2, 1, "364589006", "4", " kg "),
            _seen(3, 2, "364589006", "900", "g"),
            _seen(4, 3, "301334000", "140"),  # no centile, so the weight decides
            _seen(5, 3, "27113001", "3000", "G"),
            _seen(6, 4, "27113001", "1000", "g", d("2023-06-12")),  # not on the day of birth
            _seen(7, 5, "364589006", "n/a", "g"),
        ],
        "reference_lists": [
            {"ListName": f"{name}_centile_grams", "Code": str(week), "Item": sex, "Number": grams}
            for name, grams in (("third", 2800.0), ("tenth", 3100.0)) for week in (35, 40) for sex in "12"
        ],
    }


def _national(rows) -> tuple[int, int]:
    return next((r.numerator, r.denominator) for r in rows.collect() if r.Org_Code == "ALL")


def test_births_below_the_centiles(spark, scratch):
    folder = write_tables(spark, scratch, _tables())
    assert _national(newborns.third_centile_births(spark, folder)) == (1, 2)
    assert _national(newborns.tenth_centile_births(spark, folder)) == (2, 3)


def test_planning_scores_need_a_number_and_their_contact(spark, scratch):
    booked = [record("MSD101_ID", i, mother=f"M{i}", rn=i, UniqPregID=f"P{i}", AntenatalAppDate=BORN) for i in range(1, 6)]
    score = lambda i, value, activity=None, tool=newborns.PLANNING_TOOL: record(
        "MotherRecord_ID", i, mother=f"M{i}", rn=i, UniqPregID=f"P{i}", SourceTable="MSD104", ToolTypeSNOMED=tool, Score=value, CareActIDMother=activity
    )
    folder = write_tables(spark, scratch, {
        "submissions": [submission(1)], "bookings": booked,
        "mother_records": [score(1, " 7 "), score(2, "99"), score(3, "0", "A3"), score(4, "5", "missing"), score(5, "5", tool="other")],
        "contact_activities": [record("MSD202_ID", 1, mother="M3", rn=3, UniqPregID="P3", CareActIDMother="A3")],
    })
    assert _national(newborns.planning_score_recorded(spark, folder)) == (2, 5)


def test_dictionary_codes_are_counted_in_the_log(spark, scratch):
    rules = "MSDDEF2 - Rejected - M001010 is odd.|   |M0010101 - Warning - M001010 is blank."
    folder = write_tables(spark, scratch, {
        "reference_lists": [{"ListName": "data_dictionary", "Code": "M001010", "Item": "MSD001", "Name": "A", "Text": rules},
                            {"ListName": "data_dictionary", "Code": "M001020", "Item": "MSD001", "Name": "B", "Text": "No rule applies to m001020."}],
        "validation_log": [{"LogID": 1, "TableName": "MSD001", "Code": "MSDDEF2", "Message": "Rejected: M001010"}],
    })
    got = {(r.UID, r.ValidationCode, r.messages) for r in newborns.dictionary_validation_codes(spark, folder).collect()}
    assert got == {("M001010", "MSDDEF2", 1), ("M001010", "M0010101", 0)}
