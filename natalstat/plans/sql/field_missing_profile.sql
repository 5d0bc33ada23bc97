-- Rows and missing values per provider, record table and column of the latest submissions for the newest month.
WITH rp AS (SELECT max(RPStartDate) AS s FROM submissions),
latest AS (SELECT max(UniqSubmissionID) AS sid FROM submissions CROSS JOIN rp WHERE RPStartDate = rp.s GROUP BY OrgCodeProvider),
  mothers_agg AS (
    SELECT r.OrgCodeProvider, count(r.MSD001_ID) AS denominator,
           count(*) FILTER (WHERE "MSD001_ID" IS NULL) AS "MSD001_ID",
           count(*) FILTER (WHERE "Person_ID_Mother" IS NULL) AS "Person_ID_Mother",
           count(*) FILTER (WHERE "RecordNumber" IS NULL) AS "RecordNumber",
           count(*) FILTER (WHERE "PersonBirthDateMother" IS NULL) AS "PersonBirthDateMother",
           count(*) FILTER (WHERE "EthnicCategoryMother" IS NULL) AS "EthnicCategoryMother",
           count(*) FILTER (WHERE "LSOAMother2011" IS NULL) AS "LSOAMother2011",
           count(*) FILTER (WHERE "LAD_UAMother" IS NULL) AS "LAD_UAMother",
           count(*) FILTER (WHERE "PostcodeDistrictMother" IS NULL) AS "PostcodeDistrictMother",
           count(*) FILTER (WHERE "Rank_IMD_Decile_2015" IS NULL) AS "Rank_IMD_Decile_2015"
    FROM mothers r JOIN latest l ON l.sid = r.UniqSubmissionID CROSS JOIN rp
    WHERE r.RPStartDate = rp.s
    GROUP BY r.OrgCodeProvider
  ),
  bookings_agg AS (
    SELECT r.OrgCodeProvider, count(r.MSD101_ID) AS denominator,
           count(*) FILTER (WHERE "MSD101_ID" IS NULL) AS "MSD101_ID",
           count(*) FILTER (WHERE "Person_ID_Mother" IS NULL) AS "Person_ID_Mother",
           count(*) FILTER (WHERE "RecordNumber" IS NULL) AS "RecordNumber",
           count(*) FILTER (WHERE "UniqPregID" IS NULL) AS "UniqPregID",
           count(*) FILTER (WHERE "PregnancyID" IS NULL) AS "PregnancyID",
           count(*) FILTER (WHERE "AntenatalAppDate" IS NULL) AS "AntenatalAppDate",
           count(*) FILTER (WHERE "EDDAgreed" IS NULL) AS "EDDAgreed",
           count(*) FILTER (WHERE "DischargeDateMatService" IS NULL) AS "DischargeDateMatService",
           count(*) FILTER (WHERE "GestAgeBooking" IS NULL) AS "GestAgeBooking",
           count(*) FILTER (WHERE "AgeAtBookingMother" IS NULL) AS "AgeAtBookingMother",
           count(*) FILTER (WHERE "PreviousLiveBirths" IS NULL) AS "PreviousLiveBirths",
           count(*) FILTER (WHERE "PreviousStillBirths" IS NULL) AS "PreviousStillBirths",
           count(*) FILTER (WHERE "PreviousCaesareanSections" IS NULL) AS "PreviousCaesareanSections",
           count(*) FILTER (WHERE "OrgSiteIDBooking" IS NULL) AS "OrgSiteIDBooking",
           count(*) FILTER (WHERE "ComplexSocialFactorsInd" IS NULL) AS "ComplexSocialFactorsInd",
           count(*) FILTER (WHERE "FolicAcidSupplement" IS NULL) AS "FolicAcidSupplement",
           count(*) FILTER (WHERE "PersonBMIBand" IS NULL) AS "PersonBMIBand",
           count(*) FILTER (WHERE "AlcoholUnitsPerWeekBand" IS NULL) AS "AlcoholUnitsPerWeekBand"
    FROM bookings r JOIN latest l ON l.sid = r.UniqSubmissionID CROSS JOIN rp
    WHERE r.RPStartDate = rp.s
    GROUP BY r.OrgCodeProvider
  ),
  care_plans_agg AS (
    SELECT r.OrgCodeProvider, count(r.MSD102_ID) AS denominator,
           count(*) FILTER (WHERE "MSD102_ID" IS NULL) AS "MSD102_ID",
           count(*) FILTER (WHERE "Person_ID_Mother" IS NULL) AS "Person_ID_Mother",
           count(*) FILTER (WHERE "RecordNumber" IS NULL) AS "RecordNumber",
           count(*) FILTER (WHERE "UniqPregID" IS NULL) AS "UniqPregID",
           count(*) FILTER (WHERE "CarePlanDate" IS NULL) AS "CarePlanDate",
           count(*) FILTER (WHERE "CarePlanType" IS NULL) AS "CarePlanType",
           count(*) FILTER (WHERE "ContCarePathInd" IS NULL) AS "ContCarePathInd",
           count(*) FILTER (WHERE "MatPersCarePlanInd" IS NULL) AS "MatPersCarePlanInd",
           count(*) FILTER (WHERE "CareProfLID" IS NULL) AS "CareProfLID",
           count(*) FILTER (WHERE "TeamLocalID" IS NULL) AS "TeamLocalID"
    FROM care_plans r JOIN latest l ON l.sid = r.UniqSubmissionID CROSS JOIN rp
    WHERE r.RPStartDate = rp.s
    GROUP BY r.OrgCodeProvider
  ),
  contacts_agg AS (
    SELECT r.OrgCodeProvider, count(r.MSD201_ID) AS denominator,
           count(*) FILTER (WHERE "MSD201_ID" IS NULL) AS "MSD201_ID",
           count(*) FILTER (WHERE "Person_ID_Mother" IS NULL) AS "Person_ID_Mother",
           count(*) FILTER (WHERE "RecordNumber" IS NULL) AS "RecordNumber",
           count(*) FILTER (WHERE "UniqPregID" IS NULL) AS "UniqPregID",
           count(*) FILTER (WHERE "CareConID" IS NULL) AS "CareConID",
           count(*) FILTER (WHERE "CContactDate" IS NULL) AS "CContactDate",
           count(*) FILTER (WHERE "AttendCode" IS NULL) AS "AttendCode",
           count(*) FILTER (WHERE "GestAgeCContactDate" IS NULL) AS "GestAgeCContactDate"
    FROM contacts r JOIN latest l ON l.sid = r.UniqSubmissionID CROSS JOIN rp
    WHERE r.RPStartDate = rp.s
    GROUP BY r.OrgCodeProvider
  ),
  contact_activities_agg AS (
    SELECT r.OrgCodeProvider, count(r.MSD202_ID) AS denominator,
           count(*) FILTER (WHERE "MSD202_ID" IS NULL) AS "MSD202_ID",
           count(*) FILTER (WHERE "Person_ID_Mother" IS NULL) AS "Person_ID_Mother",
           count(*) FILTER (WHERE "RecordNumber" IS NULL) AS "RecordNumber",
           count(*) FILTER (WHERE "UniqPregID" IS NULL) AS "UniqPregID",
           count(*) FILTER (WHERE "CareConID" IS NULL) AS "CareConID",
           count(*) FILTER (WHERE "CareActIDMother" IS NULL) AS "CareActIDMother",
           count(*) FILTER (WHERE "CareProfLID" IS NULL) AS "CareProfLID",
           count(*) FILTER (WHERE "TeamLocalID" IS NULL) AS "TeamLocalID",
           count(*) FILTER (WHERE "FindingCode" IS NULL) AS "FindingCode",
           count(*) FILTER (WHERE "FindingScheme" IS NULL) AS "FindingScheme",
           count(*) FILTER (WHERE "ObsCode" IS NULL) AS "ObsCode",
           count(*) FILTER (WHERE "ObsScheme" IS NULL) AS "ObsScheme",
           count(*) FILTER (WHERE "ObsValue" IS NULL) AS "ObsValue",
           count(*) FILTER (WHERE "UCUMUnit" IS NULL) AS "UCUMUnit",
           count(*) FILTER (WHERE "COMonReading" IS NULL) AS "COMonReading",
           count(*) FILTER (WHERE "CigarettesPerDay" IS NULL) AS "CigarettesPerDay"
    FROM contact_activities r JOIN latest l ON l.sid = r.UniqSubmissionID CROSS JOIN rp
    WHERE r.RPStartDate = rp.s
    GROUP BY r.OrgCodeProvider
  ),
  labours_agg AS (
    SELECT r.OrgCodeProvider, count(r.MSD301_ID) AS denominator,
           count(*) FILTER (WHERE "MSD301_ID" IS NULL) AS "MSD301_ID",
           count(*) FILTER (WHERE "Person_ID_Mother" IS NULL) AS "Person_ID_Mother",
           count(*) FILTER (WHERE "RecordNumber" IS NULL) AS "RecordNumber",
           count(*) FILTER (WHERE "UniqPregID" IS NULL) AS "UniqPregID",
           count(*) FILTER (WHERE "LabourDeliveryID" IS NULL) AS "LabourDeliveryID",
           count(*) FILTER (WHERE "BirthsPerLabandDel" IS NULL) AS "BirthsPerLabandDel",
           count(*) FILTER (WHERE "LabourOnsetMethod" IS NULL) AS "LabourOnsetMethod",
           count(*) FILTER (WHERE "LabourOnsetDate" IS NULL) AS "LabourOnsetDate",
           count(*) FILTER (WHERE "CaesareanDate" IS NULL) AS "CaesareanDate",
           count(*) FILTER (WHERE "SettingIntraCare" IS NULL) AS "SettingIntraCare"
    FROM labours r JOIN latest l ON l.sid = r.UniqSubmissionID CROSS JOIN rp
    WHERE r.RPStartDate = rp.s
    GROUP BY r.OrgCodeProvider
  ),
  labour_activities_agg AS (
    SELECT r.OrgCodeProvider, count(r.MSD302_ID) AS denominator,
           count(*) FILTER (WHERE "MSD302_ID" IS NULL) AS "MSD302_ID",
           count(*) FILTER (WHERE "Person_ID_Mother" IS NULL) AS "Person_ID_Mother",
           count(*) FILTER (WHERE "RecordNumber" IS NULL) AS "RecordNumber",
           count(*) FILTER (WHERE "UniqPregID" IS NULL) AS "UniqPregID",
           count(*) FILTER (WHERE "LabourDeliveryID" IS NULL) AS "LabourDeliveryID",
           count(*) FILTER (WHERE "ClinInterDateMother" IS NULL) AS "ClinInterDateMother",
           count(*) FILTER (WHERE "CareProfLID" IS NULL) AS "CareProfLID",
           count(*) FILTER (WHERE "TeamLocalID" IS NULL) AS "TeamLocalID",
           count(*) FILTER (WHERE "ProcedureCode" IS NULL) AS "ProcedureCode",
           count(*) FILTER (WHERE "FindingCode" IS NULL) AS "FindingCode",
           count(*) FILTER (WHERE "ObsCode" IS NULL) AS "ObsCode",
           count(*) FILTER (WHERE "ObsValue" IS NULL) AS "ObsValue",
           count(*) FILTER (WHERE "UCUMUnit" IS NULL) AS "UCUMUnit",
           count(*) FILTER (WHERE "GenitalTractTraumaticLesion" IS NULL) AS "GenitalTractTraumaticLesion",
           count(*) FILTER (WHERE "LabourAnaesthesiaType" IS NULL) AS "LabourAnaesthesiaType",
           count(*) FILTER (WHERE "OxytocinAdministeredInd" IS NULL) AS "OxytocinAdministeredInd"
    FROM labour_activities r JOIN latest l ON l.sid = r.UniqSubmissionID CROSS JOIN rp
    WHERE r.RPStartDate = rp.s
    GROUP BY r.OrgCodeProvider
  ),
  babies_agg AS (
    SELECT r.OrgCodeProvider, count(r.MSD401_ID) AS denominator,
           count(*) FILTER (WHERE "MSD401_ID" IS NULL) AS "MSD401_ID",
           count(*) FILTER (WHERE "Person_ID_Mother" IS NULL) AS "Person_ID_Mother",
           count(*) FILTER (WHERE "RecordNumber" IS NULL) AS "RecordNumber",
           count(*) FILTER (WHERE "UniqPregID" IS NULL) AS "UniqPregID",
           count(*) FILTER (WHERE "Person_ID_Baby" IS NULL) AS "Person_ID_Baby",
           count(*) FILTER (WHERE "LabourDeliveryID" IS NULL) AS "LabourDeliveryID",
           count(*) FILTER (WHERE "PersonBirthDateBaby" IS NULL) AS "PersonBirthDateBaby",
           count(*) FILTER (WHERE "GestationLengthBirth" IS NULL) AS "GestationLengthBirth",
           count(*) FILTER (WHERE "PregOutcome" IS NULL) AS "PregOutcome",
           count(*) FILTER (WHERE "DeliveryMethodCode" IS NULL) AS "DeliveryMethodCode",
           count(*) FILTER (WHERE "FetusPresentation" IS NULL) AS "FetusPresentation",
           count(*) FILTER (WHERE "PersonPhenSex" IS NULL) AS "PersonPhenSex",
           count(*) FILTER (WHERE "SettingPlaceBirth" IS NULL) AS "SettingPlaceBirth",
           count(*) FILTER (WHERE "OrgSiteIDActualDelivery" IS NULL) AS "OrgSiteIDActualDelivery",
           count(*) FILTER (WHERE "BabyFirstFeedIndCode" IS NULL) AS "BabyFirstFeedIndCode",
           count(*) FILTER (WHERE "SkinToSkinContact1HourInd" IS NULL) AS "SkinToSkinContact1HourInd"
    FROM babies r JOIN latest l ON l.sid = r.UniqSubmissionID CROSS JOIN rp
    WHERE r.RPStartDate = rp.s
    GROUP BY r.OrgCodeProvider
  )
SELECT OrgCodeProvider, 'mothers' AS source_table, column_name, CAST(denominator AS BIGINT) AS denominator, CAST(missing AS BIGINT) AS missing
FROM mothers_agg UNPIVOT (missing FOR column_name IN ("MSD001_ID", "Person_ID_Mother", "RecordNumber", "PersonBirthDateMother", "EthnicCategoryMother", "LSOAMother2011", "LAD_UAMother", "PostcodeDistrictMother", "Rank_IMD_Decile_2015"))
UNION ALL
SELECT OrgCodeProvider, 'bookings' AS source_table, column_name, CAST(denominator AS BIGINT) AS denominator, CAST(missing AS BIGINT) AS missing
FROM bookings_agg UNPIVOT (missing FOR column_name IN ("MSD101_ID", "Person_ID_Mother", "RecordNumber", "UniqPregID", "PregnancyID", "AntenatalAppDate", "EDDAgreed", "DischargeDateMatService", "GestAgeBooking", "AgeAtBookingMother", "PreviousLiveBirths", "PreviousStillBirths", "PreviousCaesareanSections", "OrgSiteIDBooking", "ComplexSocialFactorsInd", "FolicAcidSupplement", "PersonBMIBand", "AlcoholUnitsPerWeekBand"))
UNION ALL
SELECT OrgCodeProvider, 'care_plans' AS source_table, column_name, CAST(denominator AS BIGINT) AS denominator, CAST(missing AS BIGINT) AS missing
FROM care_plans_agg UNPIVOT (missing FOR column_name IN ("MSD102_ID", "Person_ID_Mother", "RecordNumber", "UniqPregID", "CarePlanDate", "CarePlanType", "ContCarePathInd", "MatPersCarePlanInd", "CareProfLID", "TeamLocalID"))
UNION ALL
SELECT OrgCodeProvider, 'contacts' AS source_table, column_name, CAST(denominator AS BIGINT) AS denominator, CAST(missing AS BIGINT) AS missing
FROM contacts_agg UNPIVOT (missing FOR column_name IN ("MSD201_ID", "Person_ID_Mother", "RecordNumber", "UniqPregID", "CareConID", "CContactDate", "AttendCode", "GestAgeCContactDate"))
UNION ALL
SELECT OrgCodeProvider, 'contact_activities' AS source_table, column_name, CAST(denominator AS BIGINT) AS denominator, CAST(missing AS BIGINT) AS missing
FROM contact_activities_agg UNPIVOT (missing FOR column_name IN ("MSD202_ID", "Person_ID_Mother", "RecordNumber", "UniqPregID", "CareConID", "CareActIDMother", "CareProfLID", "TeamLocalID", "FindingCode", "FindingScheme", "ObsCode", "ObsScheme", "ObsValue", "UCUMUnit", "COMonReading", "CigarettesPerDay"))
UNION ALL
SELECT OrgCodeProvider, 'labours' AS source_table, column_name, CAST(denominator AS BIGINT) AS denominator, CAST(missing AS BIGINT) AS missing
FROM labours_agg UNPIVOT (missing FOR column_name IN ("MSD301_ID", "Person_ID_Mother", "RecordNumber", "UniqPregID", "LabourDeliveryID", "BirthsPerLabandDel", "LabourOnsetMethod", "LabourOnsetDate", "CaesareanDate", "SettingIntraCare"))
UNION ALL
SELECT OrgCodeProvider, 'labour_activities' AS source_table, column_name, CAST(denominator AS BIGINT) AS denominator, CAST(missing AS BIGINT) AS missing
FROM labour_activities_agg UNPIVOT (missing FOR column_name IN ("MSD302_ID", "Person_ID_Mother", "RecordNumber", "UniqPregID", "LabourDeliveryID", "ClinInterDateMother", "CareProfLID", "TeamLocalID", "ProcedureCode", "FindingCode", "ObsCode", "ObsValue", "UCUMUnit", "GenitalTractTraumaticLesion", "LabourAnaesthesiaType", "OxytocinAdministeredInd"))
UNION ALL
SELECT OrgCodeProvider, 'babies' AS source_table, column_name, CAST(denominator AS BIGINT) AS denominator, CAST(missing AS BIGINT) AS missing
FROM babies_agg UNPIVOT (missing FOR column_name IN ("MSD401_ID", "Person_ID_Mother", "RecordNumber", "UniqPregID", "Person_ID_Baby", "LabourDeliveryID", "PersonBirthDateBaby", "GestationLengthBirth", "PregOutcome", "DeliveryMethodCode", "FetusPresentation", "PersonPhenSex", "SettingPlaceBirth", "OrgSiteIDActualDelivery", "BabyFirstFeedIndCode", "SkinToSkinContact1HourInd"))
