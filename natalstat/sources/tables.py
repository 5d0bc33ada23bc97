"""Declared schemas and readers for the submission and reference tables.

Each table is one Parquet dataset named after the table (``<dir>/<name>.parquet``).
Reading with a declared schema avoids footer inference on thousands of files and
fixes the types the measures rely on (codes stay strings, so leading zeros survive).
A month filter on ``RPStartDate`` reaches the scan as a pushed filter, and prunes
whole partitions when a store is partitioned by month.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from natalstat.session import checkpoint_dir

S, L, I, D, TS, DBL = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DateType(),
    T.TimestampType(),
    T.DoubleType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


def _record(row_id: str, *extra: tuple[str, T.DataType], pregnancy: bool = True) -> T.StructType:
    head = [
        (row_id, L),
        ("UniqSubmissionID", L),
        ("OrgCodeProvider", S),
        ("RPStartDate", D),
        ("RPEndDate", D),
        ("Person_ID_Mother", S),
        ("RecordNumber", L),
    ]
    if pregnancy:
        head.append(("UniqPregID", S))
    return _schema(*head, *extra)


SCHEMAS: dict[str, T.StructType] = {
    "org_units": _schema(
        ("ORG_CODE", S),
        ("ORG_TYPE_CODE", S),
        ("NAME", S),
        ("SHORT_NAME", S),
        ("BUSINESS_START_DATE", D),
        ("BUSINESS_END_DATE", D),
        ("ORG_OPEN_DATE", D),
        ("ORG_CLOSE_DATE", D),
    ),
    "org_links": _schema(
        ("REL_FROM_ORG_CODE", S),
        ("REL_TO_ORG_CODE", S),
        ("REL_FROM_ORG_TYPE_CODE", S),
        ("REL_TO_ORG_TYPE_CODE", S),
        ("REL_TYPE_CODE", S),
        ("REL_IS_CURRENT", I),
        ("REL_OPEN_DATE", D),
        ("REL_CLOSE_DATE", D),
    ),
    "annual_deliveries": _schema(
        ("Fyear", I), ("org_level", S), ("org_code", S), ("TotalDeliveries_HES", I)
    ),
    "submissions": _schema(
        ("UniqSubmissionID", L),
        ("OrgCodeProvider", S),
        ("RPStartDate", D),
        ("RPEndDate", D),
        ("SubmittedAt", TS),
    ),
    "mothers": _record(
        "MSD001_ID",
        ("PersonBirthDateMother", D),
        ("EthnicCategoryMother", S),
        ("LSOAMother2011", S),
        ("LAD_UAMother", S),
        ("PostcodeDistrictMother", S),
        ("Rank_IMD_Decile_2015", S),
        pregnancy=False,
    ),
    "bookings": _record(
        "MSD101_ID",
        ("PregnancyID", S),
        ("AntenatalAppDate", D),
        ("EDDAgreed", D),
        ("DischargeDateMatService", D),
        ("GestAgeBooking", I),
        ("AgeAtBookingMother", I),
        ("PreviousLiveBirths", I),
        ("PreviousStillBirths", I),
        ("PreviousCaesareanSections", I),
        ("OrgSiteIDBooking", S),
        ("ComplexSocialFactorsInd", S),
        ("FolicAcidSupplement", S),
        ("PersonBMIBand", S),
        ("AlcoholUnitsPerWeekBand", S),
    ),
    "care_plans": _record(
        "MSD102_ID",
        ("CarePlanDate", D),
        ("CarePlanType", S),
        ("ContCarePathInd", S),
        ("MatPersCarePlanInd", S),
        ("CareProfLID", S),
        ("TeamLocalID", S),
    ),
    "contacts": _record(
        "MSD201_ID",
        ("CareConID", S),
        ("CContactDate", D),
        ("AttendCode", S),
        ("GestAgeCContactDate", I),
    ),
    "contact_activities": _record(
        "MSD202_ID",
        ("CareConID", S),
        ("CareActIDMother", S),
        ("CareProfLID", S),
        ("TeamLocalID", S),
        ("FindingCode", S),
        ("FindingScheme", S),
        ("ObsCode", S),
        ("ObsScheme", S),
        ("ObsValue", S),
        ("UCUMUnit", S),
        ("COMonReading", DBL),
        ("CigarettesPerDay", I),
    ),
    "labours": _record(
        "MSD301_ID",
        ("LabourDeliveryID", S),
        ("BirthsPerLabandDel", I),
        ("LabourOnsetMethod", S),
        ("LabourOnsetDate", D),
        ("CaesareanDate", D),
        ("SettingIntraCare", S),
    ),
    "labour_activities": _record(
        "MSD302_ID",
        ("LabourDeliveryID", S),
        ("ClinInterDateMother", D),
        ("CareProfLID", S),
        ("TeamLocalID", S),
        ("ProcedureCode", S),
        ("FindingCode", S),
        ("ObsCode", S),
        ("ObsValue", S),
        ("UCUMUnit", S),
        ("GenitalTractTraumaticLesion", S),
        ("LabourAnaesthesiaType", S),
        ("OxytocinAdministeredInd", S),
    ),
    "babies": _record(
        "MSD401_ID",
        ("Person_ID_Baby", S),
        ("LabourDeliveryID", S),
        ("PersonBirthDateBaby", D),
        ("GestationLengthBirth", I),
        ("PregOutcome", S),
        ("DeliveryMethodCode", S),
        ("FetusPresentation", S),
        ("PersonPhenSex", S),
        ("SettingPlaceBirth", S),
        ("OrgSiteIDActualDelivery", S),
        ("BabyFirstFeedIndCode", S),
        ("SkinToSkinContact1HourInd", S),
    ),
    "baby_activities": _record(
        "MSD405_ID",
        ("Person_ID_Baby", S),
        ("CareActIDBaby", S),
        ("ClinInterDateBaby", D),
        ("ObsCode", S),
        ("ObsValue", S),
        ("UCUMUnit", S),
        ("MasterSnomedCTObsCode", S),
        ("ApgarScore", S),
    ),
    # Several small submitted tables in one; SourceTable names the one a row comes from.
    "mother_records": _record(
        "MotherRecord_ID",
        ("SourceTable", S),
        ("OrgCodeGMPMother", S),
        ("OrgIDSubICBLocGP", S),
        ("StartDateGMPReg", D),
        ("EndDateGMPReg", D),
        ("CCGResponsibilityMother", S),
        ("UltrasoundDate", D),
        ("NoFetusesDatingUltrasound", I),
        ("CareActIDMother", S),
        ("CompDate", D),
        ("ToolTypeSNOMED", S),
        ("Score", S),
        ("DiagDate", D),
        ("Diag", S),
        ("PrevDiag", S),
        ("Situation", S),
        ("FindingDate", D),
        ("FindingCode", S),
        ("ObsDate", D),
        ("ObsCode", S),
        ("ObsValue", S),
        ("UCUMUnit", S),
    ),
    "reference_lists": _schema(
        ("ListName", S), ("Code", S), ("Item", S), ("Name", S), ("Text", S), ("Number", DBL), ("StartDate", D), ("EndDate", D)
    ),
    "validation_log": _schema(
        ("LogID", L), ("UniqSubmissionID", L), ("TableName", S), ("RowIndex", L), ("Code", S), ("Message", S), ("Action", S)
    ),
}

# The record tables, in the order the data-quality outputs list them.
RECORD_TABLES = (
    "mothers",
    "bookings",
    "care_plans",
    "contacts",
    "contact_activities",
    "labours",
    "labour_activities",
    "babies",
)

# The row id (first column) of each record table.
ROW_ID = {name: SCHEMAS[name].fields[0].name for name in RECORD_TABLES}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


class Sources:
    """Lazy handles on the tables of one source folder.

    ``src.bookings`` reads the bookings table; ``src.month("bookings", rp)`` also
    filters it to one reporting month so the filter reaches the scan. ``serves`` names
    the reporting months that will be published from this handle, so that one pass over
    the history can serve them all.
    """

    def __init__(self, spark: SparkSession, source_dir: str, serves: tuple = ()):
        self.spark = spark
        self.source_dir = source_dir
        self.serves = serves

    def once(self, name: str, rp, build: Callable[[], DataFrame]) -> DataFrame:
        """A small frame of one month that many jobs read: built once per handle, and stored when a checkpoint folder is set."""
        held = self.__dict__.setdefault("_held", {})
        # Jobs that run side by side wait for a frame instead of each building it.
        with self.__dict__.setdefault("_locks", {}).setdefault((name, rp), RLock()):
            if (name, rp) not in held:
                frame = build()
                held[name, rp] = frame.checkpoint() if checkpoint_dir(self.spark) is not None else frame
        return held[name, rp]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.source_dir, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def month(self, name: str, rp) -> DataFrame:
        return self.table(name).where(F.col("RPStartDate") == F.lit(rp.start))

    def months(self, name: str, first, last) -> DataFrame:
        """Rows of the reporting months from ``first`` to ``last`` inclusive."""
        return self.table(name).where(
            F.col("RPStartDate").between(F.lit(first.start), F.lit(last.start))
        )

    def up_to(self, name: str, rp) -> DataFrame:
        """All history up to and including the month."""
        return self.table(name).where(F.col("RPStartDate") <= F.lit(rp.start))


def any_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)
