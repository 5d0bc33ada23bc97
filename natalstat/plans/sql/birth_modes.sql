-- Modes of birth among mothers of live term singletons born in the newest month.
WITH rp AS (
  SELECT max(RPStartDate) AS s, last_day(max(RPStartDate)) AS e FROM submissions
),
cohort AS (
  SELECT b.OrgCodeProvider, b.Person_ID_Mother, b.UniqSubmissionID,
         TRY_CAST(trim(b.DeliveryMethodCode) AS INTEGER) AS m
  FROM babies b
  JOIN labours l ON b.LabourDeliveryID = l.LabourDeliveryID AND b.UniqSubmissionID = l.UniqSubmissionID
  CROSS JOIN rp
  WHERE b.RPStartDate = rp.s
    AND b.PersonBirthDateBaby BETWEEN rp.s AND rp.e
    AND b.PregOutcome = '01'
    AND b.GestationLengthBirth BETWEEN 259 AND 315
    AND l.BirthsPerLabandDel = 1
),
newest AS (
  SELECT c.* FROM cohort c
  WHERE c.UniqSubmissionID = (SELECT max(x.UniqSubmissionID) FROM cohort x WHERE x.Person_ID_Mother = c.Person_ID_Mother)
),
indicators(Indicator) AS (
  VALUES ('Spontaneous'), ('Instrumental'), ('Forceps'), ('Ventouse'), ('Caesarean'),
         ('Planned_Caesarean'), ('Emergency_Caesarean'), ('Other_Unknown')
),
flagged AS (
  SELECT n.OrgCodeProvider, n.Person_ID_Mother, i.Indicator,
    CASE i.Indicator
      WHEN 'Spontaneous' THEN m IN (0, 1)
      WHEN 'Instrumental' THEN m IN (2, 3, 4)
      WHEN 'Forceps' THEN m IN (2, 3)
      WHEN 'Ventouse' THEN m = 4
      WHEN 'Caesarean' THEN m IN (7, 8)
      WHEN 'Planned_Caesarean' THEN m = 7
      WHEN 'Emergency_Caesarean' THEN m = 8
      ELSE m IS NULL OR m NOT IN (0, 1, 2, 3, 4, 7, 8)
    END AS hit
  FROM newest n CROSS JOIN indicators i
),
provider AS (
  SELECT 'Provider' AS Org_Level, OrgCodeProvider AS Org_Code, Indicator,
         count(DISTINCT CASE WHEN hit THEN Person_ID_Mother END) AS numerator,
         count(DISTINCT Person_ID_Mother) AS denominator
  FROM flagged GROUP BY OrgCodeProvider, Indicator
),
counts AS (
  SELECT * FROM provider
  UNION ALL
  SELECT 'National', 'ALL', Indicator, sum(numerator), sum(denominator) FROM provider GROUP BY Indicator
),
rounded AS (
  SELECT *,
    CASE WHEN numerator BETWEEN 1 AND 7 THEN 5 ELSE ((numerator + 2) // 5) * 5 END AS numerator_rounded,
    CASE WHEN denominator BETWEEN 1 AND 7 THEN 5 ELSE ((denominator + 2) // 5) * 5 END AS denominator_rounded
  FROM counts
)
SELECT Org_Level, Org_Code, Indicator,
  CAST(numerator AS BIGINT) AS numerator, CAST(denominator AS BIGINT) AS denominator,
  CAST(numerator_rounded AS BIGINT) AS numerator_rounded, CAST(denominator_rounded AS BIGINT) AS denominator_rounded,
  CASE WHEN denominator_rounded = 0 THEN NULL
       ELSE ((2000 * numerator_rounded + denominator_rounded) // (2 * denominator_rounded)) / 10.0 END AS rate
FROM rounded
