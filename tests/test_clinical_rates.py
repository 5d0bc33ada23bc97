"""The twelve clinical rates, birth settings and safeguarding on made-up births, with numbers worked out by hand."""

from __future__ import annotations

import datetime as dt

from natalstat.functions.periods import Period
from natalstat.plans import cqim, measures
from natalstat.sources.tables import Sources
from tests.tables import RP, d, record, submission, write_tables

PERIOD = Period(RP)
MAY = d("2023-05-01")


def _birth(i, month=RP, labour=None, history=(0, 0, 0), apgar=None, acts=(), **baby):
    """Rows of one birth: a live term singleton, head first, born without help after labour began by itself."""
    day = month.replace(day=10)
    head = dict(mother=f"M{i}", RPStartDate=month, sub=1 if month == RP else 2, rn=i)
    keys = dict(UniqPregID=f"P{i}", LabourDeliveryID=f"L{i}")
    baby = dict(
        PersonBirthDateBaby=day, PregOutcome="01", GestationLengthBirth=280, DeliveryMethodCode="0", FetusPresentation="01",
        BabyFirstFeedIndCode="03", SettingPlaceBirth="01", **keys,
    ) | baby
    labour = dict(BirthsPerLabandDel=1, LabourOnsetMethod="1", LabourOnsetDate=day, **keys) | (labour or {})
    live, still, sections = history
    rows = {
        "babies": [record("MSD401_ID", i, **head, Person_ID_Baby=f"B{i}", **baby)],
        "labours": [record("MSD301_ID", i, **head, **labour)],
        "bookings": [record(
            "MSD101_ID", i, **head, UniqPregID=f"P{i}", AntenatalAppDate=d("2023-01-01"),
            PreviousLiveBirths=live, PreviousStillBirths=still, PreviousCaesareanSections=sections,
        )],
        "labour_activities": [record("MSD302_ID", 10 * i + k, **head, **keys, **(dict(ClinInterDateMother=day) | act)) for k, act in enumerate(acts)],
    }
    if apgar is not None:
        score = dict(UniqPregID=f"P{i}", Person_ID_Baby=f"B{i}", MasterSnomedCTObsCode="169909004", ApgarScore=str(apgar))
        rows["baby_activities"] = [record("MSD405_ID", i, **head, **score)]
    return rows


def _tables(births):
    tables = {"submissions": [submission(1), submission(2, start=MAY)]}
    for rows in births:
        for name, own in rows.items():
            tables.setdefault(name, []).extend(own)
    return tables


def test_clinical_rates_by_hand(spark, scratch):
    tear, epidural, loss = dict(GenitalTractTraumaticLesion="399031001"), dict(LabourAnaesthesiaType="01"), dict(ObsCode="47821001", ObsValue="1500")
    smoker, former = dict(FindingCode="56294008"), dict(FindingCode="8392000")
    births = [
        _birth(1, apgar=6, BabyFirstFeedIndCode="01"),
        # Preterm: counts in the preterm rate only.
        _birth(2, apgar=2, GestationLengthBirth=230, DeliveryMethodCode="7", BabyFirstFeedIndCode="02"),
        # Induced first birth by caesarean.
        _birth(3, apgar=7, labour=dict(LabourOnsetMethod="3"), DeliveryMethodCode="8"),
        # One earlier birth, by caesarean: a vaginal birth with a severe tear, and another caesarean.
        _birth(4, apgar=10, history=(1, 0, 1), acts=[tear]),
        _birth(5, history=(1, 0, 1), DeliveryMethodCode="7", BabyFirstFeedIndCode=None),
        # A twin pregnancy leaves all rates of singletons.
        _birth(6, labour=dict(BirthsPerLabandDel=2), history=(2, 0, 0)),
        # Last month's births: heavy loss and a smoker; a former smoker, by caesarean.
        _birth(7, month=MAY, acts=[loss, smoker]),
        _birth(8, month=MAY, DeliveryMethodCode="7", acts=[dict(loss, ObsValue="1499"), former]),
        _birth(9, history=(3, 0, 0), acts=[epidural]),
    ]
    tables = _tables(births)
    codes = cqim.codes.ANAESTHESIA_TYPES
    for row in tables["labour_activities"]:
        if row.get("LabourAnaesthesiaType"):
            row["LabourAnaesthesiaType"] = codes[0]
    # Two women book in June: one smokes, of the other nothing is known.
    for i, finding in ((20, "56294008"), (21, None)):
        head = dict(mother=f"M{i}", rn=i, UniqPregID=f"P{i}")
        tables["bookings"].append(record("MSD101_ID", i, **head, AntenatalAppDate=d("2023-06-05")))
        tables.setdefault("contacts", []).append(record("MSD201_ID", i, **head, CareConID=f"C{i}", CContactDate=d("2023-06-05")))
        tables.setdefault("contact_activities", []).append(record("MSD202_ID", i, **head, CareConID=f"C{i}", CareActIDMother=f"A{i}", FindingCode=finding))
    src = Sources(spark, write_tables(spark, scratch, tables))
    counted = cqim._count_specs(cqim.Facts(src, PERIOD), [r.spec for r in cqim.rate_specs()]).collect()
    assert {r.merged_provider for r in counted} == {"R1"}
    assert {r.Indicator: (r.numerator, r.denominator) for r in counted} == {
        "CQIMApgar": (1, 3),  # scored term singletons: 1, 3, 4
        "CQIMBreastfeeding": (2, 6),  # June's births with a known feed: all but 5
        "CQIMPPH": (1, 2),  # the births before June: 7, 8
        "CQIMPreterm": (1, 6),  # June's singletons: 1 to 5, 9
        "CQIMSmokingBooking": (1, 1),
        "CQIMSmokingDelivery": (1, 2),
        "CQIMTears": (1, 4),  # vaginal term singleton births: 1, 4, 7, 9
        "CQIMBWOI": (2, 3),  # June's spontaneous ones: 1, 4, 9; 9 had an epidural
        "CQIMVBAC": (1, 2),  # 4, 5
        "CQIMRobson01": (1, 3),  # first births after spontaneous labour: 1, 7, 8
        "CQIMRobson02": (1, 1),  # 3
        "CQIMRobson05": (1, 2),  # 4, 5
    }


def test_birth_settings_by_hand(spark, scratch):
    settings = ["01", "01", "02", "03", "04", "98", None]
    births = [_birth(i, SettingPlaceBirth=s) for i, s in enumerate(settings, 1)] + [_birth(8, PregOutcome="02"), _birth(9, GestationLengthBirth=250)]
    rows = measures.birth_settings_frame(Sources(spark, write_tables(spark, scratch, _tables(births))), PERIOD).collect()
    got = {r.Indicator: (r.numerator, r.denominator) for r in rows if r.Org_Level == "Provider"}
    assert got == {
        "Recorded": (6, 7), "Home": (1, 7), "Freestanding_Midwifery_Unit": (1, 7), "Alongside_Midwifery_Unit": (1, 7),
        "Obstetric_Unit": (2, 7), "Other": (1, 7), "Midwife_Led": (3, 7), "Unknown": (1, 7),
    }


def test_transfers_and_safeguarding_by_hand(spark, scratch):
    adult, unborn = (dict(FindingCode=c) for c in ("766561000000109", "878111000000109"))
    late = dict(adult, ClinInterDateMother=d("2023-06-10") + dt.timedelta(1))
    births = [
        _birth(1, labour=dict(SettingIntraCare="04"), acts=[adult]),
        _birth(2, labour=dict(SettingIntraCare="05"), SettingPlaceBirth="04", acts=[unborn, adult]),
        _birth(3, labour=dict(SettingIntraCare="02"), acts=[late]),
        _birth(4, labour=dict(SettingIntraCare="01"), acts=[dict(unborn, ClinInterDateMother=None)]),
    ]
    src = Sources(spark, write_tables(spark, scratch, _tables(births)))
    moved = {r.Indicator: (r.numerator, r.denominator) for r in measures.birth_transfers_frame(src, PERIOD).collect() if r.Org_Level == "Provider"}
    assert moved == {"Home_to_Obstetric": (1, 2), "Alongside_to_Obstetric": (1, 1), "Midwife_Led_to_Obstetric": (2, 3)}
    concerns = {r.Indicator: (r.numerator, r.denominator) for r in measures.safeguarding_frame(src, PERIOD).collect() if r.Org_Level == "Provider"}
    assert concerns == {"Safeguarding_Adult": (2, 4), "Safeguarding_Unborn_Child": (2, 4), "Safeguarding_Either": (3, 4), "Safeguarding_Both": (1, 4)}
