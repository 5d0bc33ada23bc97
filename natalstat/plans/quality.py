"""Data-quality profiling of the latest submissions: the data quality file and its parts.

For every record table, one aggregation over the latest submissions' rows (grouped by
provider and submission) computes, for every profiled field at once, the number of
missing values, placeholder ("default") codes, values outside the field's domain,
and — for fields that apply only under a condition — the conditional denominator and
missing count. The wide result is then unpivoted to one row per field. A table is
read once, however many fields it has.

Field rules are data: placeholder codes, value domains and applicability conditions
are stated below, per table and field.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalstat.functions.periods import Period, resolve_period
from natalstat.functions.rounding import round5
from natalstat.operators.sizing import broadcast_small
from natalstat.plans.submissions import HEADER_COLUMNS, table_submission_flags_frame
from natalstat.operators.versions import latest_rows
from natalstat.sources.tables import RECORD_TABLES, ROW_ID, Sources

# Placeholder codes per (table, field): values that mean "not known" rather than missing.
DEFAULT_CODES = {
    ("mothers", "EthnicCategoryMother"): ("99",),
    ("bookings", "OrgSiteIDBooking"): ("ZZ201", "ZZ203", "ZZ888", "ZZ999"),
    ("labours", "SettingIntraCare"): ("99",),
    ("labours", "LabourOnsetMethod"): ("9",),
    ("babies", "PersonPhenSex"): ("X",),
    ("babies", "FetusPresentation"): ("4",),
    ("babies", "OrgSiteIDActualDelivery"): ("ZZ777",),
    ("babies", "SettingPlaceBirth"): ("99",),
}

# Valid values of coded fields (compared after trimming and upper-casing).
_YN = ("Y", "N")
DOMAINS = {
    ("mothers", "EthnicCategoryMother"): ("A", "B", "C", "D", "E", "F", "G", "H", "J", "K", "L", "M", "N", "P", "R", "S", "Z", "99"),
    ("mothers", "Rank_IMD_Decile_2015"): tuple(str(i) for i in range(0, 11)),
    ("bookings", "ComplexSocialFactorsInd"): _YN,
    ("bookings", "FolicAcidSupplement"): ("01", "02", "03", "ZZ"),
    ("care_plans", "ContCarePathInd"): _YN,
    ("care_plans", "MatPersCarePlanInd"): _YN,
    ("contacts", "AttendCode"): ("2", "3", "4", "5", "6", "7"),
    ("labours", "LabourOnsetMethod"): ("1", "2", "3", "4", "5", "9"),
    ("labours", "SettingIntraCare"): ("01", "02", "03", "04", "05", "06", "07", "08", "09", "10", "11", "12", "98", "99"),
    ("labour_activities", "OxytocinAdministeredInd"): _YN,
    ("babies", "PregOutcome"): ("01", "02", "03", "04"),
    ("babies", "DeliveryMethodCode"): tuple(str(i) for i in range(10)),
    ("babies", "FetusPresentation"): ("01", "02", "03", "04", "XX"),
    ("babies", "BabyFirstFeedIndCode"): ("01", "02", "03"),
    ("babies", "SkinToSkinContact1HourInd"): _YN,
    ("babies", "SettingPlaceBirth"): ("01", "02", "03", "04", "05", "06", "07", "08", "09", "10", "11", "12", "98", "99"),
}

# Fields that apply only where a condition holds (SQL over the table's columns).
_OBS = "FindingScheme is not null or FindingCode is not null"
_CA_OBS = "ObsScheme is not null or ObsCode is not null or ObsValue is not null or UCUMUnit is not null"
_LA_OBS = "ObsCode is not null or ObsValue is not null or UCUMUnit is not null"
CONDITIONAL = {
    ("contact_activities", "FindingScheme"): _OBS,
    ("contact_activities", "FindingCode"): _OBS,
    ("contact_activities", "ObsScheme"): _CA_OBS,
    ("contact_activities", "ObsCode"): _CA_OBS,
    ("contact_activities", "ObsValue"): _CA_OBS,
    ("contact_activities", "UCUMUnit"): _CA_OBS,
    ("labour_activities", "ProcedureCode"): "ProcedureCode is not null",
    ("labour_activities", "FindingCode"): "FindingCode is not null",
    ("labour_activities", "ObsCode"): _LA_OBS,
    ("labour_activities", "ObsValue"): _LA_OBS,
    ("labour_activities", "UCUMUnit"): _LA_OBS,
}

# Key fields of the data-quality maturity index.
MATURITY_FIELDS = (
    ("mothers", "EthnicCategoryMother"),
    ("mothers", "PersonBirthDateMother"),
    ("bookings", "GestAgeBooking"),
    ("bookings", "ComplexSocialFactorsInd"),
    ("babies", "DeliveryMethodCode"),
    ("babies", "GestationLengthBirth"),
    ("babies", "BabyFirstFeedIndCode"),
)


def _text(col: str) -> Column:
    return F.upper(F.trim(F.col(col).cast("string")))


def field_profile(rows: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Per key group and field of one table: rows, missing, default, invalid and conditional counts."""
    columns = [c for c in rows.columns if c not in HEADER_COLUMNS and c not in keys]
    aggs = [F.count(F.col(ROW_ID[table])).alias("_rows")]
    for i, c in enumerate(columns):
        missing = F.col(c).isNull() | (F.trim(F.col(c).cast("string")) == "")
        default = F.lit(False)
        if (table, c) in DEFAULT_CODES:
            default = _text(c).isin(*DEFAULT_CODES[(table, c)])
        invalid = F.lit(False)
        if (table, c) in DOMAINS:
            invalid = ~missing & ~default & ~_text(c).isin(*DOMAINS[(table, c)])
        aggs += [
            F.count_if(missing).alias(f"_m{i}"),
            F.count_if(default).alias(f"_d{i}"),
            F.count_if(invalid).alias(f"_i{i}"),
        ]
        if (table, c) in CONDITIONAL:
            applies = F.coalesce(F.expr(CONDITIONAL[(table, c)]), F.lit(False))
            aggs += [F.count_if(applies).alias(f"_cd{i}"), F.count_if(applies & missing).alias(f"_cm{i}")]
    wide = rows.groupBy(*keys).agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("field"),
                    (F.col(f"_cd{i}") if (table, c) in CONDITIONAL else F.col("_rows")).cast("long").alias("denominator"),
                    (F.col(f"_cm{i}") if (table, c) in CONDITIONAL else F.col(f"_m{i}")).cast("long").alias("missing"),
                    F.col(f"_d{i}").cast("long").alias("default"),
                    F.col(f"_i{i}").cast("long").alias("invalid"),
                    F.lit((table, c) in CONDITIONAL).alias("conditional"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )
    return wide.select(*keys, F.lit(table).alias("source_table"), stacked.alias("_f")).select(*keys, "source_table", "_f.*")


def profile_frame(src: Sources, rp: Period, keys: tuple[str, ...] = ("OrgCodeProvider", "UniqSubmissionID")) -> DataFrame:
    """Field profile of every record table over the latest submissions of the month."""
    parts = [field_profile(latest_rows(src.table(t), src.submissions, rp), t, list(keys)) for t in RECORD_TABLES]
    out = reduce(DataFrame.unionByName, parts)
    valid = F.greatest(F.col("denominator") - F.col("missing") - F.col("default") - F.col("invalid"), F.lit(0))
    return out.withColumn("valid", valid.cast("long"))


def dq_default_codes_frame(src: Sources, rp: Period) -> DataFrame:
    """Placeholder codes per submission for every field that has them."""
    prof = profile_frame(src, rp)
    fields = F.array(*[F.struct(F.lit(t).alias("t"), F.lit(c).alias("c")) for t, c in DEFAULT_CODES])
    wanted = src.spark.range(1).select(F.explode(fields).alias("_k")).select(F.col("_k.t").alias("source_table"), F.col("_k.c").alias("field"))
    return prof.join(broadcast_small(wanted), ["source_table", "field"]).select(
        "OrgCodeProvider", "UniqSubmissionID", "source_table", "field", "default"
    )


def dq_conditional_missing_frame(src: Sources, rp: Period) -> DataFrame:
    """Denominator and missing counts for fields that apply only under a rule."""
    return profile_frame(src, rp).where("conditional").select(
        "OrgCodeProvider", "UniqSubmissionID", "source_table", "field", "denominator", "missing"
    )


def dq_invalid_warnings_frame(src: Sources, rp: Period) -> DataFrame:
    """Warnings per submission of the month and field in the validation log, without those of rejected rows.

    A message names its field by the identifier that the data dictionary explains; a field that the
    dictionary lacks keeps the identifier alone.
    """
    sent = src.month("submissions", rp).select("UniqSubmissionID", "OrgCodeProvider")
    log = src.validation_log.join(broadcast_small(sent), "UniqSubmissionID")
    row = ["UniqSubmissionID", "TableName", "RowIndex"]
    warnings = log.where(F.col("Action") == "warn").join(log.where(F.col("Action") == "reject_record").select(*row), row, "left_anti")
    fields = src.reference_lists.where(F.col("ListName") == "data_dictionary").select(F.col("Code").alias("field_id"), F.col("Name").alias("field"))
    counted = warnings.groupBy(
        "UniqSubmissionID", "OrgCodeProvider", F.col("TableName").alias("source_table"), F.substring("Message", 11, 7).alias("field_id")
    ).agg(F.count("*").alias("invalid"))
    return counted.join(broadcast_small(fields.dropDuplicates(["field_id"])), "field_id", "left").select(
        "UniqSubmissionID", "OrgCodeProvider", "source_table", "field_id", "field", "invalid"
    )


def data_quality_file_frame(src: Sources, rp: Period) -> DataFrame:
    """Per provider, table and field: valid, default, invalid and missing against a denominator.

    Each count is rounded on its own for publication; each provider and table also
    carries its submission flag (1 when its latest submission sent rows).
    """
    prof = profile_frame(src, rp, keys=("OrgCodeProvider",))
    flags = table_submission_flags_frame(src, rp)
    out = prof.join(flags, ["OrgCodeProvider", "source_table"], "left")
    return out.select(
        F.lit(rp.start).alias("RPStartDate"),
        "OrgCodeProvider",
        "source_table",
        "field",
        round5("denominator").alias("denominator_rounded"),
        round5("valid").alias("valid_rounded"),
        round5("default").alias("default_rounded"),
        round5("invalid").alias("invalid_rounded"),
        round5("missing").alias("missing_rounded"),
        F.coalesce("submitted", F.lit(0)).alias("submitted"),
    )


def dq_maturity_frame(src: Sources, rp: Period) -> DataFrame:
    """For the key fields, over all the month's rows: completeness and validity per provider.

    Complete = valid + default + invalid over all rows; valid share = (valid +
    default) over complete.
    """
    parts = []
    for t in sorted({t for t, _ in MATURITY_FIELDS}):
        prof = field_profile(src.month(t, rp), t, ["OrgCodeProvider"])
        keep = [c for tt, c in MATURITY_FIELDS if tt == t]
        parts.append(prof.where(F.col("field").isin(*keep)))
    prof = reduce(DataFrame.unionByName, parts)
    prof = prof.withColumn("valid", F.greatest(F.col("denominator") - F.col("missing") - F.col("default") - F.col("invalid"), F.lit(0)))
    complete = F.col("valid") + F.col("default") + F.col("invalid")
    return prof.select(
        F.lit(rp.start).alias("RPStartDate"),
        "OrgCodeProvider",
        "source_table",
        "field",
        complete.alias("complete_numerator"),
        F.col("denominator").alias("complete_denominator"),
        (F.col("valid") + F.col("default")).alias("valid_numerator"),
        F.col("default").alias("default_numerator"),
        complete.alias("valid_denominator"),
        F.round(F.try_divide(complete * 100.0, F.col("denominator")), 1).alias("completeness_pct"),
        F.round(F.try_divide((F.col("valid") + F.col("default")) * 100.0, complete), 1).alias("validity_pct"),
    )


def _run(frame):
    def run(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
        return frame(Sources(spark, source_dir), resolve_period(spark, source_dir, rp))

    run.__doc__ = frame.__doc__
    return run


data_quality_file = _run(data_quality_file_frame)
dq_default_codes = _run(dq_default_codes_frame)
dq_conditional_missing = _run(dq_conditional_missing_frame)
dq_invalid_warnings = _run(dq_invalid_warnings_frame)
dq_maturity_index = _run(dq_maturity_frame)
