-- Preterm shares among mothers of registrable singleton births over 154 days, counted again per level.
WITH rp AS (
  SELECT max(RPStartDate) AS s, last_day(max(RPStartDate)) AS e FROM submissions
),
cohort AS (
  SELECT b.OrgCodeProvider, b.Person_ID_Mother, b.GestationLengthBirth AS g
  FROM babies b
  JOIN labours l ON b.LabourDeliveryID = l.LabourDeliveryID AND b.UniqSubmissionID = l.UniqSubmissionID
  CROSS JOIN rp
  WHERE b.RPStartDate = rp.s
    AND b.PersonBirthDateBaby BETWEEN rp.s AND rp.e
    AND b.PregOutcome IN ('01', '02', '03', '04')
    AND b.GestationLengthBirth > 154
    AND l.BirthsPerLabandDel = 1
),
levels AS (
  SELECT 'Provider' AS Org_Level, OrgCodeProvider AS Org_Code, Person_ID_Mother, g FROM cohort
  UNION ALL
  SELECT 'National', 'ALL', Person_ID_Mother, g FROM cohort
),
counts AS (
  SELECT Org_Level, Org_Code, 'Preterm_155_167' AS Indicator,
         count(DISTINCT CASE WHEN g BETWEEN 155 AND 167 THEN Person_ID_Mother END) AS numerator,
         count(DISTINCT Person_ID_Mother) AS denominator
  FROM levels GROUP BY Org_Level, Org_Code
  UNION ALL
  SELECT Org_Level, Org_Code, 'Preterm_168_258',
         count(DISTINCT CASE WHEN g BETWEEN 168 AND 258 THEN Person_ID_Mother END),
         count(DISTINCT Person_ID_Mother)
  FROM levels GROUP BY Org_Level, Org_Code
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
