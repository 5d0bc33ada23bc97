"""Record-level derivations on hand-built deliveries, bookings and activities (all made up)."""

from __future__ import annotations

import datetime as dt

from natalstat.functions.periods import Period
from natalstat.operators import babies as baby_ops
from natalstat.operators import deliveries
from natalstat.operators import derivations as smoking
from natalstat.sources.tables import SCHEMAS, Sources
from tests.tables import RP, d, record, submission, write_tables

PERIOD = Period(RP)


def _src(spark, scratch, tables):
    return Sources(spark, write_tables(spark, scratch, tables))


def test_first_lesion_in_list_order_not_severity(spark, scratch):
    # Delivery L1 has a fourth-degree tear and a labial tear: labial comes first in the list.
    # L2 is a caesarean (method 7 only) and is left out; L3 mixes 1 and 5, also out.
    # L4 has an activity without any lesion; L5 has a lesion code in odd case/padding-free form.
    tables = {
        "submissions": [submission(1)],
        "babies": [
            record("MSD401_ID", 1, LabourDeliveryID="L1", UniqPregID="P1", Person_ID_Baby="B1", PersonBirthDateBaby=d("2023-06-03"), DeliveryMethodCode="0"),
            record("MSD401_ID", 2, LabourDeliveryID="L2", UniqPregID="P2", Person_ID_Baby="B2", PersonBirthDateBaby=d("2023-06-03"), DeliveryMethodCode="7"),
            record("MSD401_ID", 3, LabourDeliveryID="L3", UniqPregID="P3", Person_ID_Baby="B3", PersonBirthDateBaby=d("2023-06-04"), DeliveryMethodCode="1"),
            record("MSD401_ID", 4, LabourDeliveryID="L3", UniqPregID="P3", Person_ID_Baby="B4", PersonBirthDateBaby=d("2023-06-04"), DeliveryMethodCode="5"),
            record("MSD401_ID", 5, LabourDeliveryID="L4", UniqPregID="P4", Person_ID_Baby="B5", PersonBirthDateBaby=d("2023-06-05"), DeliveryMethodCode=" 2"),
            record("MSD401_ID", 6, LabourDeliveryID="L5", UniqPregID="P5", Person_ID_Baby="B6", PersonBirthDateBaby=d("2023-05-31"), DeliveryMethodCode="0"),
        ],
        "labour_activities": [
            record("MSD302_ID", 1, LabourDeliveryID="L1", UniqPregID="P1", GenitalTractTraumaticLesion="399031001"),
            record("MSD302_ID", 2, LabourDeliveryID="L1", UniqPregID="P1", GenitalTractTraumaticLesion="249221003"),
            record("MSD302_ID", 3, LabourDeliveryID="L2", UniqPregID="P2", GenitalTractTraumaticLesion="6234006"),
            record("MSD302_ID", 4, LabourDeliveryID="L3", UniqPregID="P3", GenitalTractTraumaticLesion="6234006"),
            record("MSD302_ID", 5, LabourDeliveryID="L4", UniqPregID="P4", ProcedureCode="12345"),
            record("MSD302_ID", 6, LabourDeliveryID="L5", UniqPregID="P5", GenitalTractTraumaticLesion="6234006"),
        ],
    }
    got = {r.LabourDeliveryID: (r.GenitalTractTraumaticLesion, r.GenitalTractTraumaticLesionGroup)
           for r in deliveries.genital_trauma(_src(spark, scratch, tables), PERIOD).collect()}
    assert got == {
        "L1": ("Labial tear", "At least one traumatic lesion"),
        "L4": ("No traumatic lesion reported", "No traumatic lesion reported"),
    }


def test_robson_spontaneous_and_induced_first_births(spark, scratch):
    tables = {
        "submissions": [submission(1)],
        "labours": [
            record("MSD301_ID", 1, LabourDeliveryID="L1", UniqPregID="P1", LabourOnsetMethod="1", LabourOnsetDate=d("2023-06-02")),
            record("MSD301_ID", 2, LabourDeliveryID="L2", UniqPregID="P2", LabourOnsetMethod="3", LabourOnsetDate=d("2023-06-02")),
            # Pre-labour caesarean, no onset date: induced-or-caesarean group.
            record("MSD301_ID", 3, LabourDeliveryID="L3", UniqPregID="P3", LabourOnsetMethod="9", CaesareanDate=d("2023-06-02")),
            # Preterm cephalic: group 10.
            record("MSD301_ID", 4, LabourDeliveryID="L4", UniqPregID="P4", LabourOnsetMethod="1", LabourOnsetDate=d("2023-06-02")),
        ],
        "bookings": [
            record("MSD101_ID", i, UniqPregID=f"P{i}", PreviousLiveBirths=0, PreviousCaesareanSections=0) for i in range(1, 5)
        ],
        "babies": [
            record("MSD401_ID", i, LabourDeliveryID=f"L{i}", UniqPregID=f"P{i}", Person_ID_Baby=f"B{i}", FetusPresentation="01",
                   GestationLengthBirth=200 if i == 4 else 280) for i in range(1, 5)
        ],
        "labour_activities": [
            record("MSD302_ID", i, LabourDeliveryID=f"L{i}", UniqPregID=f"P{i}") for i in range(1, 5)
        ],
    }
    got = sorted((r.LabourDeliveryID, r.robson_group) for r in deliveries.robson_groups(_src(spark, scratch, tables), PERIOD).collect())
    assert got == [("L1", 1), ("L2", 2), ("L3", 2), ("L4", 10)]


def test_smoking_at_booking_priority(spark, scratch):
    # P1: a same-day non-smoker finding beats an off-day smoker reading.
    # P2: only an off-day unknown finding -> Unknown. P3: no evidence -> null.
    # P4: CO reading of exactly 4 on the day -> Smoker.
    app = d("2023-06-10")
    tables = {
        "bookings": [record("MSD101_ID", i, UniqPregID=f"P{i}", AntenatalAppDate=app) for i in range(1, 5)],
        "contacts": [
            record("MSD201_ID", 1, UniqPregID="P1", CareConID="C1", CContactDate=app),
            record("MSD201_ID", 2, UniqPregID="P1", CareConID="C2", CContactDate=d("2023-06-12")),
            record("MSD201_ID", 3, UniqPregID="P2", CareConID="C3", CContactDate=d("2023-06-08")),
            record("MSD201_ID", 4, UniqPregID="P3", CareConID="C4", CContactDate=d("2023-06-20")),
            record("MSD201_ID", 5, UniqPregID="P4", CareConID="C5", CContactDate=app),
        ],
        "contact_activities": [
            record("MSD202_ID", 1, UniqPregID="P1", CareConID="C1", CareActIDMother="A1", FindingCode="8392000"),
            record("MSD202_ID", 2, UniqPregID="P1", CareConID="C2", CareActIDMother="A2", COMonReading=9.0),
            record("MSD202_ID", 3, UniqPregID="P2", CareConID="C3", CareActIDMother="A3", FindingCode="266927001"),
            record("MSD202_ID", 4, UniqPregID="P3", CareConID="C4", CareActIDMother="A4", COMonReading=12.0),
            record("MSD202_ID", 5, UniqPregID="P4", CareConID="C5", CareActIDMother="A5", COMonReading=4.0),
        ],
    }
    got = {r.UniqPregID: r.smoking_status for r in smoking.smoking_at_booking(_src(spark, scratch, tables), PERIOD).collect()}
    assert got == {"P1": "Non-Smoker / Ex-Smoker", "P2": "Unknown", "P3": None, "P4": "Smoker"}


def _baby_activity_schema():
    from pyspark.sql import types as T

    return T.StructType([
        T.StructField("MSD405_ID", T.LongType()),
        T.StructField("UniqSubmissionID", T.LongType()),
        T.StructField("OrgCodeProvider", T.StringType()),
        T.StructField("Person_ID_Mother", T.StringType()),
        T.StructField("RecordNumber", T.LongType()),
        T.StructField("UniqPregID", T.StringType()),
        T.StructField("Person_ID_Baby", T.StringType()),
        T.StructField("CareActIDBaby", T.StringType()),
        T.StructField("ClinInterDateBaby", T.DateType()),
        T.StructField("ObsCode", T.StringType()),
        T.StructField("ObsValue", T.StringType()),
        T.StructField("UCUMUnit", T.StringType()),
        T.StructField("MasterSnomedCTObsCode", T.StringType()),
        T.StructField("ApgarScore", T.StringType()),
    ])


def test_birthweight_and_apgar_from_baby_activities(spark):
    born = d("2023-06-03")
    babies = spark.createDataFrame(
        [tuple(record("MSD401_ID", 1, UniqPregID="P1", Person_ID_Baby="B1", PersonBirthDateBaby=born).get(f.name) for f in SCHEMAS["babies"].fields)],
        SCHEMAS["babies"],
    )
    rows = [
        # Made-up observations: a junk weight, a body weight on a later day (ignored),
        # a birth weight in kg, and two Apgar scores.
        (1, 1, "R1", "M1", 1, "P1", "B1", "A1", born, "364589006", "n/a", "g", None, None),
        (2, 1, "R1", "M1", 1, "P1", "B1", "A2", dt.date(2023, 6, 5), "27113001", "3100", "g", None, None),
        (3, 1, "R1", "M1", 1, "P1", "B1", "A3", dt.date(2023, 6, 1), "364589006", "3.4567", " kg ", None, None),
        (4, 1, "R1", "M1", 1, "P1", "B1", "A9", born, None, None, None, "169909004", "9"),
        (5, 1, "R1", "M1", 1, "P1", "B1", "A4", born, None, None, None, "169909004", "7"),
    ]
    acts = spark.createDataFrame(rows, _baby_activity_schema())
    weights = baby_ops.birthweight(acts, babies).collect()
    assert [(r.MSD405_ID, r.birthweight_grams) for r in weights] == [(3, 3457)]
    apgar = baby_ops.apgar_five_minutes(acts, babies).collect()
    assert [(r.CareActIDBaby, r.ApgarScore) for r in apgar] == [("A4", 7.0)]


def test_smoking_status_counts_match_brute_force(spark, sf001):
    """Distinct women per stage and status, and per stage, recounted in pandas from the derived rows."""
    from natalstat.functions.periods import resolve_period
    from natalstat.plans import derivations as plans

    rp = resolve_period(spark, sf001, None)
    rows = plans.smoking_status_rows(Sources(spark, sf001), rp).toPandas()
    national = rows.assign(OrgCodeProvider="ALL")
    expected = {}
    for level, frame in (("Provider", rows), ("National", national)):
        women = frame.drop_duplicates().groupby(["OrgCodeProvider", "Stage", "Status"]).Person_ID_Mother.nunique()
        total = frame.groupby(["OrgCodeProvider", "Stage"]).Person_ID_Mother.nunique()
        for (org, stage, status), n in women.items():
            expected[(level, org, stage, status)] = (n, total[(org, stage)])
    got = {
        (r.Org_Level, r.Org_Code, r.Stage, r.Status): (r.women, r.total)
        for r in plans.smoking_status_counts(spark, sf001).collect()
    }
    assert got == expected
    assert {k[2] for k in got} == {"Booking", "Delivery"}
