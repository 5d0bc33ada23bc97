"""The monthly counts file: bookings, births, deliveries and care plans by banded dimensions.

Each base table holds one row per counted unit (a woman or a baby) and record, with
the unit's organisation codes at every geography level and one label per banded
dimension. :func:`geography_cube` counts distinct units for every dimension value
at every level in one aggregation: rows are unpivoted to (dimension, level) pairs,
reduced to distinct (key, unit) pairs (a shuffle on a key that includes the unit id,
so the hot provider spreads out), then counted per key. Geography lookups come from
the organisation tables (hundreds of rows) and are broadcast.

Levels: National, Provider, NHS England (Region), MBRRACE Grouping, Local
Maternity System, Commissioner, Local Authority of Residence and Site (booking site
for bookings, delivery site for births and deliveries).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natalstat.functions.periods import Period, resolve_period
from natalstat.functions.rounding import round5
from natalstat.operators import commissioners
from natalstat.operators import deliveries as delivery_ops
from natalstat.operators import derivations as smoking
from natalstat.operators import organisations as orgs
from natalstat.operators.babies import weight_and_apgar
from natalstat.operators.publish import NATIONAL, NATIONAL_CODE, PEER_LEVEL, PROVIDER, REGION_LEVEL, SYSTEM_LEVEL
from natalstat.operators.sizing import broadcast_small
from natalstat.operators.versions import latest_submission_ids, pick_latest
from natalstat.plans.common import in_month, upper_trim
from natalstat.plans.submissions import CARE_PLAN_TYPES
from natalstat.sources.tables import Sources

MISSING = "Missing Value / Value outside reporting parameters"
UNKNOWN = "Unknown"
COMMISSIONER_LEVEL, LA_LEVEL, SITE_LEVEL = "Commissioner", "Local Authority of Residence", "Site"
LEVEL_ORDER = [NATIONAL, REGION_LEVEL, PEER_LEVEL, SYSTEM_LEVEL, PROVIDER, COMMISSIONER_LEVEL, LA_LEVEL, SITE_LEVEL]
COUNT_COLUMNS = [
    "RPStartDate", "RPEndDate", "Count_Of", "Dimension", "Org_Level", "Org_Code", "Org_Name", "Measure", "Value",
]


def _band(column: Column, ranges: list[tuple[int, int, str]], otherwise: str = MISSING) -> Column:
    expr = None
    for lo, hi, label in ranges:
        cond = column.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


def _recode(column: Column, mapping: dict[str, str], otherwise: str = MISSING) -> Column:
    expr = None
    for code, label in mapping.items():
        expr = F.when(column == code, label) if expr is None else expr.when(column == code, label)
    return expr.otherwise(otherwise)


# Age at booking bands (years).
AGE_BANDS = [(11, 19, "Under 20"), (20, 24, "20 to 24"), (25, 29, "25 to 29"), (30, 34, "30 to 34"),
             (35, 39, "35 to 39"), (40, 44, "40 to 44"), (45, 60, "45 or Over")]
# Gestation at booking bands (days).
BOOKING_GESTATION_BANDS = [(0, 70, "0 to 70 days"), (71, 90, "71 to 90 days"), (91, 140, "91 to 140 days"), (141, 999, "141+ days")]
# Gestation at birth bands (days), and the term split.
BIRTH_GESTATION_BANDS = [
    (141, 195, "27 weeks and under"), (196, 223, "28 to 31 weeks"), (224, 237, "32 to 33 weeks"), (238, 258, "34 to 36 weeks"),
    (259, 265, "37 weeks"), (266, 272, "38 weeks"), (273, 279, "39 weeks"), (280, 286, "40 weeks"), (287, 293, "41 weeks"),
    (294, 300, "42 weeks"), (301, 315, "43 weeks and over"),
]
TERM_SPLIT = [(141, 258, "<37 weeks"), (259, 315, ">=37 weeks")]
# Ethnic category codes to published groups.
ETHNIC_CATEGORY_GROUPS = {
    "A": "White", "B": "White", "C": "White", "D": "Mixed", "E": "Mixed", "F": "Mixed", "G": "Mixed",
    "H": "Asian or Asian British", "J": "Asian or Asian British", "K": "Asian or Asian British", "L": "Asian or Asian British",
    "M": "Black or Black British", "N": "Black or Black British", "P": "Black or Black British",
    "R": "Any other ethnic group", "S": "Any other ethnic group", "Z": "Not Stated", "99": "Not known",
}
# BMI band text to published groups.
# Folic acid supplement codes.
FOLIC_ACID = {"01": "Has been taking prior to becoming pregnant", "02": "Started taking once pregnancy confirmed",
              "03": "Not taking folic acid supplement",
              "ZZ": "Not Stated (Person asked but declined to provide a response)"}
# Place of birth setting codes.
BIRTH_SETTINGS = {
    "01": "NHS Obstetric unit (including theatre)", "02": "NHS Alongside midwifery unit",
    "03": "NHS Freestanding midwifery unit (FMU)", "04": "Home (NHS care)", "05": "Home (private care)",
    "06": "Private hospital", "07": "Maternity assessment or triage unit/ area",
    "08": "NHS ward/health care setting without delivery facilities", "09": "In transit (with NHS ambulance services)",
    "10": "In transit (with private ambulance services)", "11": "In transit (without healthcare services present)",
    "12": "Non-domestic and non-health care setting", "98": "Other (not listed)", "99": "Not known (not recorded)",
}


def geography_lookup(src: Sources, rp: Period) -> DataFrame:
    """Trust -> region, peer group and system codes at the period end (a row for each system of a trust)."""
    return src.once("geography", rp, lambda: orgs.trust_geography(src.org_units, src.org_links, rp).select(
        F.col("trust_code").alias("OrgCodeProvider"),
        "region_code",
        F.coalesce("peer_group_code", "peer_group_name").alias("peer_group"),
        "system_code",
    ))


def org_name_lookup(src: Sources, rp: Period) -> DataFrame:
    """Display name of every organisation code in the directory, valid at the period end."""
    codes = src.org_units.select(F.col("ORG_CODE").alias("org_code"))
    return orgs.org_names(src.org_units, codes, rp).withColumn("org_name", F.upper(F.trim("org_name")))


def _latest(src: Sources, name: str, rp: Period) -> DataFrame:
    ids = latest_submission_ids(src.submissions, rp).select("UniqSubmissionID")
    return src.month(name, rp).join(broadcast_small(ids), "UniqSubmissionID", "left_semi")


def mother_locality_frame(src: Sources, rp: Period) -> DataFrame:
    """Per mother and submission of the month: commissioner, local authority, booking and delivery sites.

    The local authority comes from the mother's demographic row in the submission,
    the booking site from her latest booking row, the delivery site from her latest
    baby row, the commissioner from her newest current practice registration.
    Codes without a value are labelled 'Unknown'.
    """
    mothers = _latest(src, "mothers", rp)
    w = Window.partitionBy("UniqSubmissionID", "Person_ID_Mother").orderBy(F.col("RecordNumber").desc(), F.col("MSD001_ID").desc())
    la = mothers.withColumn("_n", F.row_number().over(w)).where("_n = 1").select(
        "UniqSubmissionID", "Person_ID_Mother", "OrgCodeProvider", F.trim("LAD_UAMother").alias("la_code")
    )
    wb = Window.partitionBy("UniqSubmissionID", "Person_ID_Mother").orderBy(
        F.col("AntenatalAppDate").desc_nulls_last(), F.col("MSD101_ID").desc()
    )
    booking_site = (
        _latest(src, "bookings", rp).withColumn("_n", F.row_number().over(wb)).where("_n = 1")
        .select("UniqSubmissionID", "Person_ID_Mother", F.upper(F.trim("OrgSiteIDBooking")).alias("booking_site_code"))
    )
    wd = Window.partitionBy("UniqSubmissionID", "Person_ID_Mother").orderBy(
        F.col("PersonBirthDateBaby").desc_nulls_last(), F.col("MSD401_ID").desc()
    )
    delivery_site = (
        _latest(src, "babies", rp).withColumn("_n", F.row_number().over(wd)).where("_n = 1")
        .select("UniqSubmissionID", "Person_ID_Mother", F.upper(F.trim("OrgSiteIDActualDelivery")).alias("delivery_site_code"))
    )
    pair = ["UniqSubmissionID", "Person_ID_Mother"]
    registered = commissioners.registrations(_latest(src, "mother_records", rp))
    registered = pick_latest(registered, pair, [F.desc_nulls_last("started"), F.desc("row")])
    registered = commissioners.with_names(registered, src.reference_lists).select(*pair, "commissioner", "commissioner_name")
    names = org_name_lookup(src, rp)
    out = (
        la.join(registered, pair, "left").join(booking_site, ["UniqSubmissionID", "Person_ID_Mother"], "left")
        .join(delivery_site, ["UniqSubmissionID", "Person_ID_Mother"], "left")
        .join(broadcast_small(names.withColumnRenamed("org_code", "booking_site_code").withColumnRenamed("org_name", "booking_site_name")),
              "booking_site_code", "left")
        .join(broadcast_small(names.withColumnRenamed("org_code", "delivery_site_code").withColumnRenamed("org_name", "delivery_site_name")),
              "delivery_site_code", "left")
    )
    unknown = F.lit(UNKNOWN)
    return out.select(
        "UniqSubmissionID",
        "OrgCodeProvider",
        "Person_ID_Mother",
        F.coalesce("commissioner", unknown).alias("commissioner_code"),
        F.coalesce("commissioner_name", unknown).alias("commissioner_name"),
        F.coalesce(F.nullif("la_code", F.lit("")), unknown).alias("la_code"),
        F.coalesce(F.nullif("la_code", F.lit("")), unknown).alias("la_name"),
        F.coalesce("booking_site_code", unknown).alias("booking_site_code"),
        F.coalesce("booking_site_name", unknown).alias("booking_site_name"),
        F.coalesce("delivery_site_code", unknown).alias("delivery_site_code"),
        F.coalesce("delivery_site_name", unknown).alias("delivery_site_name"),
    )


def booking_base(src: Sources, rp: Period) -> DataFrame:
    """Bookings of the month in the latest submissions that have a mother row, banded."""
    status = smoking.smoking_at_booking(src, rp).select("MSD101_ID", "smoking_status")
    bookings = _latest(src, "bookings", rp).where(in_month("AntenatalAppDate", rp)).join(status, "MSD101_ID", "left")
    mothers = _latest(src, "mothers", rp).select(
        "UniqSubmissionID", "Person_ID_Mother", "EthnicCategoryMother", "Rank_IMD_Decile_2015", "LSOAMother2011", "PostcodeDistrictMother"
    ).dropDuplicates(["UniqSubmissionID", "Person_ID_Mother", "EthnicCategoryMother", "Rank_IMD_Decile_2015", "LSOAMother2011", "PostcodeDistrictMother"])
    rows = bookings.join(mothers, ["UniqSubmissionID", "Person_ID_Mother"])
    age = F.col("AgeAtBookingMother")
    plb, psb, pcs = F.col("PreviousLiveBirths"), F.col("PreviousStillBirths"), F.col("PreviousCaesareanSections")
    imd = F.trim("Rank_IMD_Decile_2015")
    dims = {
        "TotalBookings": F.lit("Total"),
        "AgeAtBookingMotherGroup": F.when(age.isNull(), "Missing Value").otherwise(_band(age, AGE_BANDS, "Value outside reporting parameters")),
        "ComplexSocialFactorsInd": F.when(F.col("ComplexSocialFactorsInd").isNull(), "Missing Value")
        .when(upper_trim("ComplexSocialFactorsInd").isin("Y", "N"), upper_trim("ComplexSocialFactorsInd"))
        .otherwise("Value outside reporting parameters"),
        "DeprivationDecileAtBooking": F.when(imd.isNotNull() & (imd != ""), imd)
        .when(F.col("LSOAMother2011").isNotNull(), "Resident Elsewhere in UK, Channel Islands or Isle of Man")
        .when(F.col("PostcodeDistrictMother") == "ZZ99", "Pseudo postcode recorded (includes no fixed abode or resident overseas)")
        .otherwise(MISSING),
        "EthnicCategoryMotherGroup": _recode(upper_trim("EthnicCategoryMother"), ETHNIC_CATEGORY_GROUPS),
        "GestAgeFormalAntenatalBookingGroup": _band(F.col("GestAgeBooking"), BOOKING_GESTATION_BANDS),
        "SmokingStatusGroupBooking": F.coalesce(F.col("smoking_status"), F.lit(MISSING)),
        "FolicAcidSupplement": _recode(upper_trim("FolicAcidSupplement"), FOLIC_ACID),
        "PreviousCaesareanSectionsGroup": F.when(pcs >= 1, "At least one Caesarean")
        .when(((plb > 0) | (psb > 0)) & (pcs == 0), "At least one Previous Birth, zero Caesareans")
        .when((F.coalesce(pcs, F.lit(0)) == 0) & (F.coalesce(plb, F.lit(0)) == 0) & (F.coalesce(psb, F.lit(0)) == 0), "Zero Previous Births")
        .otherwise(MISSING),
        "PreviousLiveBirthsGroup": F.when(plb.between(1, 4), plb.cast("string")).when(plb >= 5, "5+")
        .when(plb == 0, "No previous live births").otherwise(MISSING),
    }
    return _with_geography(src, rp, rows, "Person_ID_Mother", "OrgSiteIDBooking", dims, mean_col=age)


# Bands of birth weight in grams.
WEIGHT_BANDS = [(1, 1499, "Under 1500g"), (1500, 1999, "1500g to 1999g"), (2000, 2499, "2000g to 2499g"),
                (2500, 2999, "2500g to 2999g"), (3000, 3499, "3000g to 3499g"), (3500, 3999, "3500g to 3999g"),
                (4000, 4999, "4000g to 4999g"), (5000, 9998, "5000g and over")]
APGAR_BANDS = [(0, 6, "0 to 6"), (7, 10, "7 to 10")]
TERM = (259, 315)


def births_in_month(src: Sources, rp: Period) -> DataFrame:
    """Babies of the latest submissions born in the month, with their weight and five-minute Apgar score."""
    babies = _latest(src, "babies", rp).where(in_month("PersonBirthDateBaby", rp))
    return weight_and_apgar(babies, _latest(src, "baby_activities", rp))


def term_birth_bands(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """Weight and five-minute Apgar band of every baby born at term in the month, one row per baby."""
    births = births_in_month(*_src_rp(spark, source_dir, rp)).where(F.col("GestationLengthBirth").between(*TERM))
    births = pick_latest(births, ["Person_ID_Baby"], [F.desc("UniqSubmissionID"), F.desc("MSD401_ID")])
    return births.select(
        "Person_ID_Baby", _band(F.col("birthweight_grams"), WEIGHT_BANDS).alias("weight_band"), _band(F.col("ApgarScore"), APGAR_BANDS).alias("apgar_band")
    )


def birth_base(src: Sources, rp: Period) -> DataFrame:
    """Babies born in the month in the latest submissions, banded; weight and Apgar bands are of term births only."""
    babies = births_in_month(src, rp)
    gest = F.col("GestationLengthBirth")
    term = gest.between(*TERM)
    weight = F.col("birthweight_grams")
    dims = {
        "TotalBabies": F.lit("Total"),
        "ApgarScore5TermGroup7": F.when(term, _band(F.col("ApgarScore"), APGAR_BANDS)).otherwise(MISSING),
        "BabyFirstFeedBreastMilkStatus": F.when(F.col("BabyFirstFeedIndCode").isin("01", "02"), "Maternal or Donor Breast Milk")
        .when(F.col("BabyFirstFeedIndCode") == "03", "Not Breast Milk").otherwise(MISSING),
        "BirthweightTermGroup": F.when(term, _band(weight, WEIGHT_BANDS)).otherwise(MISSING),
        "BirthWeightTermGroup2500": F.when(term & weight.between(1, 2499), "Under 2500g")
        .when(term & weight.between(2500, 9998), "2500g and over").otherwise(MISSING),
        "GestationLengthBirth": _band(gest, BIRTH_GESTATION_BANDS),
        "GestationLengthBirthGroup37": _band(gest, TERM_SPLIT),
        "PlaceTypeActualDeliveryMidwifery": _recode(F.trim("SettingPlaceBirth"), BIRTH_SETTINGS),
        "SkinToSkinContact1HourTerm": F.when(term & upper_trim("SkinToSkinContact1HourInd").isin("Y", "N"),
                                             upper_trim("SkinToSkinContact1HourInd")).otherwise(MISSING),
    }
    return _with_geography(src, rp, babies, "Person_ID_Baby", "OrgSiteIDActualDelivery", dims)


def delivery_base(src: Sources, rp: Period) -> DataFrame:
    """Deliveries of the month per mother, banded by method group, lesion, lesion group and CO."""
    rows = delivery_ops.deliveries_base(src, rp)
    site = _latest(src, "babies", rp).where(in_month("PersonBirthDateBaby", rp)).groupBy("UniqSubmissionID", "LabourDeliveryID").agg(
        F.max("OrgSiteIDActualDelivery").alias("OrgSiteIDActualDelivery")
    )
    rows = rows.join(site, ["UniqSubmissionID", "LabourDeliveryID"], "left")
    dims = {
        "TotalDeliveries": F.lit("Total"),
        "DeliveryMethodBabyGroup": F.col("DeliveryMethodBabyGroup"),
        "GenitalTractTraumaticLesion": F.col("GenitalTractTraumaticLesion"),
        "GenitalTractTraumaticLesionGroup": F.col("GenitalTractTraumaticLesionGroup"),
        "CO_Concentration_Delivery": F.col("CO_Concentration_Delivery"),
    }
    return _with_geography(src, rp, rows, "Person_ID_Mother", "OrgSiteIDActualDelivery", dims)


def care_plan_base(src: Sources, rp: Period) -> DataFrame:
    """Women with continuity and personalised care plans dated in the month, by plan type."""
    ids = latest_submission_ids(src.submissions, rp).select("UniqSubmissionID")
    plans = src.month("care_plans", rp).join(broadcast_small(ids), "UniqSubmissionID", "left_semi").where(in_month("CarePlanDate", rp))
    dims = {}
    for prefix, column in (("CoC", "ContCarePathInd"), ("PCP", "MatPersCarePlanInd")):
        yes = upper_trim(column) == "Y"
        for label, code in CARE_PLAN_TYPES.items():
            cond = yes if code is None else yes & (F.col("CarePlanType") == code)
            dims[f"{prefix}_{label}"] = F.when(cond, "Y")
    plans = plans.withColumn("OrgSiteIDBooking", F.lit(None).cast("string"))
    return _with_geography(src, rp, plans, "Person_ID_Mother", "OrgSiteIDBooking", dims)


def _with_geography(src: Sources, rp: Period, rows: DataFrame, unit: str, site_col: str, dims: dict, mean_col: Column | None = None) -> DataFrame:
    """Attach level codes and unpivot dimensions: ``unit, Dimension, Measure, level codes[, _mean]``."""
    geo = geography_lookup(src, rp)
    loc = mother_locality_frame(src, rp).select("UniqSubmissionID", "Person_ID_Mother", "commissioner_code", "la_code")
    # A row of a trust in two systems stands twice from here on; its number keeps it from weighing twice in a mean.
    rows = rows.withColumn("_row", F.monotonically_increasing_id())
    with_geo = rows.join(broadcast_small(geo), "OrgCodeProvider", "left").join(loc, ["UniqSubmissionID", "Person_ID_Mother"], "left")
    stacked = F.explode(F.array(*[F.struct(F.lit(k).alias("Dimension"), v.cast("string").alias("Measure")) for k, v in dims.items()]))
    extra = [mean_col.cast("double").alias("_mean"), F.col("_row")] if mean_col is not None else []
    return with_geo.select(
        F.col(unit).alias("unit"),
        "OrgCodeProvider",
        "region_code",
        "peer_group",
        "system_code",
        F.coalesce("commissioner_code", F.lit(UNKNOWN)).alias("commissioner_code"),
        F.coalesce("la_code", F.lit(UNKNOWN)).alias("la_code"),
        F.coalesce(F.upper(F.trim(F.col(site_col))), F.lit(UNKNOWN)).alias("site_code"),
        *extra,
        stacked.alias("_d"),
    ).select("*", "_d.Dimension", "_d.Measure").drop("_d").where(F.col("Measure").isNotNull())


def _levels() -> list[tuple[str, Column]]:
    return [
        (NATIONAL, F.lit(NATIONAL_CODE)),
        (PROVIDER, F.col("OrgCodeProvider")),
        (REGION_LEVEL, F.col("region_code")),
        (PEER_LEVEL, F.col("peer_group")),
        (SYSTEM_LEVEL, F.col("system_code")),
        (COMMISSIONER_LEVEL, F.col("commissioner_code")),
        (LA_LEVEL, F.col("la_code")),
        (SITE_LEVEL, F.col("site_code")),
    ]


def geography_cube(base: DataFrame, count_of: str, mean_dimension: str | None = None, total_dimension: str = "TotalBookings") -> DataFrame:
    """Distinct units per dimension value at every level; with a mean dimension, its whole-number mean.

    Only positive counts appear. The mean is taken over the base rows (a woman with
    two booking rows weighs twice), read from the rows of ``total_dimension`` (one
    per base row), and rounded to a whole number.
    """
    lv = F.explode(F.array(*[F.struct(F.lit(n).alias("Org_Level"), c.cast("string").alias("Org_Code")) for n, c in _levels()]))
    cols = ["unit", "Dimension", "Measure", *(c for c in ("_mean", "_row") if c in base.columns)]
    rows = base.select(*cols, lv.alias("_lv")).select(*cols, "_lv.Org_Level", "_lv.Org_Code").where(F.col("Org_Code").isNotNull())
    counts = rows.groupBy("Dimension", "Measure", "Org_Level", "Org_Code").agg(F.count_distinct("unit").alias("Value"))
    out = counts.select(F.lit(count_of).alias("Count_Of"), "Dimension", "Org_Level", "Org_Code", "Measure", F.col("Value").cast("double"))
    if mean_dimension and "_mean" in base.columns:
        averaged = rows.where(F.col("Dimension") == F.lit(total_dimension))
        if "_row" in base.columns:
            averaged = averaged.select("Org_Level", "Org_Code", "_row", "_mean").distinct()
        mean = (
            averaged.groupBy("Org_Level", "Org_Code")
            .agg(F.avg("_mean").alias("Value"))
            .select(F.lit(count_of).alias("Count_Of"), F.lit(mean_dimension).alias("Dimension"), "Org_Level", "Org_Code",
                    F.lit("Mean").alias("Measure"), F.round("Value", 0).alias("Value"))
        )
        out = out.unionByName(mean)
    return out.where(F.col("Value") > 0)


def _finish(src: Sources, rp: Period, cube: DataFrame) -> DataFrame:
    names = org_name_lookup(src, rp)
    named = cube.join(broadcast_small(names.withColumnRenamed("org_code", "Org_Code")), "Org_Code", "left")
    org_name = F.when(F.col("Org_Level") == NATIONAL, "ALL SUBMITTERS").otherwise(F.coalesce("org_name", F.col("Org_Code")))
    return named.select(
        F.lit(rp.start).alias("RPStartDate"), F.lit(rp.end).alias("RPEndDate"), "Count_Of", "Dimension", "Org_Level",
        F.upper(F.col("Org_Code")).alias("Org_Code"), org_name.alias("Org_Name"), "Measure", "Value",
    )


def booking_counts_frame(src: Sources, rp: Period) -> DataFrame:
    return _finish(src, rp, geography_cube(booking_base(src, rp), "Women", "AgeAtBookingMotherAvg"))


def birth_counts_frame(src: Sources, rp: Period) -> DataFrame:
    return _finish(src, rp, geography_cube(birth_base(src, rp), "Babies"))


def delivery_counts_frame(src: Sources, rp: Period) -> DataFrame:
    return _finish(src, rp, geography_cube(delivery_base(src, rp), "Women"))


def care_plan_level_counts_frame(src: Sources, rp: Period) -> DataFrame:
    return _finish(src, rp, geography_cube(care_plan_base(src, rp), "Women"))


def _order(df: DataFrame) -> DataFrame:
    level_rank = F.create_map(*[x for i, n in enumerate(LEVEL_ORDER) for x in (F.lit(n), F.lit(i))])
    return df.orderBy(
        F.col("Count_Of"), F.col("Dimension"), level_rank[F.col("Org_Level")], F.lower("Org_Code").asc_nulls_last(), F.lower("Measure")
    )


def monthly_counts_frame(src: Sources, rp: Period) -> DataFrame:
    """Every count of the month, rounded for disclosure (means exempt) and in publication order."""
    raw = (
        booking_counts_frame(src, rp)
        .unionByName(birth_counts_frame(src, rp))
        .unionByName(delivery_counts_frame(src, rp))
        .unionByName(care_plan_level_counts_frame(src, rp))
    )
    rounded = F.when(F.col("Measure") == "Mean", F.col("Value")).otherwise(round5(F.col("Value")).cast("double"))
    return _order(raw.withColumn("Rounded_Value", rounded))


def counts_checks_frame(counts: DataFrame) -> DataFrame:
    """Six consistency checks of a counts file: one row per check with its failures.

    1. every required column is present; 2. each dimension reaches all eight levels;
    3. the national count of each dimension value is at most the sum at every other
    level (means excluded); 4. the gap between national and a level's sum stays
    within 10 for the total dimensions; 5. each level lists the same values of a
    dimension as national; 6. the total at each level equals the national total
    summed over submitting providers.
    """
    spark = counts.sparkSession
    missing = [c for c in COUNT_COLUMNS if c not in counts.columns]
    checks = [spark.createDataFrame([("required_columns", len(missing), ",".join(missing))], "check string, failures long, detail string")]
    c = counts.where(F.col("Measure") != "Mean")
    levels = c.groupBy("Count_Of", "Dimension").agg(F.count_distinct("Org_Level").alias("_n"))
    checks.append(levels.where(F.col("_n") < len(LEVEL_ORDER)).agg(
        F.lit("eight_levels").alias("check"), F.count(F.lit(1)).alias("failures"),
        F.concat_ws(",", F.collect_list("Dimension")).alias("detail")))
    national = c.where(F.col("Org_Level") == NATIONAL).select("Count_Of", "Dimension", "Measure", F.col("Value").alias("_nat"))
    sums = c.where(F.col("Org_Level") != NATIONAL).groupBy("Count_Of", "Dimension", "Measure", "Org_Level").agg(F.sum("Value").alias("_sum"))
    vs = sums.join(national, ["Count_Of", "Dimension", "Measure"], "left")
    checks.append(vs.where(F.coalesce(F.col("_nat"), F.lit(0.0)) > F.col("_sum")).agg(
        F.lit("national_within_level_sums").alias("check"), F.count(F.lit(1)).alias("failures"),
        F.concat_ws(",", F.collect_set(F.concat_ws("/", "Dimension", "Measure", "Org_Level"))).alias("detail")))
    totals = vs.where(F.col("Dimension").startswith("Total"))
    checks.append(totals.where(F.abs(F.col("_sum") - F.col("_nat")) > 10).agg(
        F.lit("level_gap_at_most_10").alias("check"), F.count(F.lit(1)).alias("failures"),
        F.concat_ws(",", F.collect_set(F.concat_ws("/", "Dimension", "Org_Level"))).alias("detail")))
    values = c.select("Count_Of", "Dimension", "Org_Level", "Measure").distinct()
    nat_values = values.where(F.col("Org_Level") == NATIONAL).select("Count_Of", "Dimension", "Measure")
    level_values = values.where(F.col("Org_Level") != NATIONAL)
    all_levels = level_values.select("Count_Of", "Dimension", "Org_Level").distinct()
    expected = all_levels.join(nat_values, ["Count_Of", "Dimension"])
    gaps = expected.join(level_values, ["Count_Of", "Dimension", "Org_Level", "Measure"], "left_anti").unionByName(
        level_values.join(nat_values, ["Count_Of", "Dimension", "Measure"], "left_anti").select("Count_Of", "Dimension", "Org_Level", "Measure")
    )
    checks.append(gaps.agg(
        F.lit("same_categories_each_level").alias("check"), F.count(F.lit(1)).alias("failures"),
        F.concat_ws(",", F.collect_set(F.concat_ws("/", "Dimension", "Org_Level"))).alias("detail")))
    provider_total = totals.where(F.col("Org_Level") == PROVIDER).select("Count_Of", "Dimension", F.col("_sum").alias("_prov"))
    level_totals = totals.select("Count_Of", "Dimension", "Org_Level", "_sum")
    checks.append(level_totals.join(provider_total, ["Count_Of", "Dimension"]).where(
        (F.col("Org_Level").isin(REGION_LEVEL, PEER_LEVEL, SYSTEM_LEVEL)) & (F.col("_sum") != F.col("_prov"))
    ).agg(
        F.lit("same_submitter_totals").alias("check"), F.count(F.lit(1)).alias("failures"),
        F.concat_ws(",", F.collect_set(F.concat_ws("/", "Dimension", "Org_Level"))).alias("detail")))
    out = checks[0]
    for ch in checks[1:]:
        out = out.unionByName(ch)
    return out.withColumn("passed", F.col("failures") == 0)


def _src_rp(spark: SparkSession, source_dir: str, rp):
    return Sources(spark, source_dir), resolve_period(spark, source_dir, rp)


def mother_locality(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """Commissioner, local authority, booking site and delivery site per mother for the month."""
    return mother_locality_frame(*_src_rp(spark, source_dir, rp))


def booking_counts(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """Women booked in the month by eleven banded dimensions at eight levels, with mean age."""
    return booking_counts_frame(*_src_rp(spark, source_dir, rp))


def birth_counts(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """Babies born in the month by nine banded dimensions at eight levels."""
    return birth_counts_frame(*_src_rp(spark, source_dir, rp))


def delivery_counts(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """Women delivered in the month by method group, lesion, lesion group and CO band at eight levels."""
    return delivery_counts_frame(*_src_rp(spark, source_dir, rp))


def bookings_by_commissioner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Women booked in every month by the commissioner responsible for them; one registered with several counts under each."""
    src = Sources(spark, source_dir)
    latest = src.submissions.groupBy("OrgCodeProvider", "RPStartDate").agg(F.max("UniqSubmissionID").alias("UniqSubmissionID"))
    latest = broadcast_small(latest.select("UniqSubmissionID"))
    booked = src.bookings.join(latest, "UniqSubmissionID", "left_semi").where(
        F.col("AntenatalAppDate").between(F.col("RPStartDate"), F.last_day("RPStartDate"))
    ).select("RPStartDate", "UniqSubmissionID", "RecordNumber", "Person_ID_Mother")
    registered = commissioners.registrations(src.mother_records).select("UniqSubmissionID", "RecordNumber", "commissioner")
    rows = booked.join(registered, ["UniqSubmissionID", "RecordNumber"], "left").withColumn("commissioner", F.coalesce("commissioner", F.lit(UNKNOWN)))
    women = rows.groupBy("RPStartDate", "commissioner").agg(round5(F.count_distinct("Person_ID_Mother")).alias("women"))
    return commissioners.with_names(women, src.reference_lists).select("RPStartDate", "commissioner", F.col("commissioner_name").alias("name"), "women")


def monthly_counts_publication(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """The monthly counts file, rounded and ordered; counts before rounding stay inside."""
    return monthly_counts_frame(*_src_rp(spark, source_dir, rp)).drop("Value")


def counts_file_checks(spark: SparkSession, source_dir: str, rp=None) -> DataFrame:
    """The six consistency checks run over the month's counts file.

    The counts are checkpointed to the session's checkpoint folder when one is set,
    so the six checks read one materialised file instead of recomputing it each.
    """
    from natalstat.session import checkpoint_dir

    counts = monthly_counts_frame(*_src_rp(spark, source_dir, rp))
    if checkpoint_dir(spark) is not None:
        counts = counts.checkpoint(eager=True)
    return counts_checks_frame(counts)
