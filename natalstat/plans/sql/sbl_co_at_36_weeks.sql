-- Share of pregnancies with a contact at 245-258 days in the newest month at which CO was recorded.
WITH rp AS (SELECT max(RPStartDate) AS s, last_day(max(RPStartDate)) AS e FROM submissions),
flagged AS (
  SELECT c.OrgCodeProvider, c.Person_ID_Mother, c.UniqPregID,
    EXISTS (SELECT 1 FROM contact_activities a
            WHERE a.Person_ID_Mother = c.Person_ID_Mother AND a.UniqPregID = c.UniqPregID
              AND a.CareConID = c.CareConID AND a.UniqSubmissionID = c.UniqSubmissionID
              AND a.COMonReading IS NOT NULL) AS hit
  FROM contacts c CROSS JOIN rp
  WHERE c.RPStartDate = rp.s AND c.CContactDate BETWEEN rp.s AND rp.e AND c.GestAgeCContactDate BETWEEN 245 AND 258
),
levels AS (
  SELECT 'Provider' AS Org_Level, OrgCodeProvider AS Org_Code, Person_ID_Mother, UniqPregID, hit FROM flagged
  UNION ALL SELECT 'National', 'ALL', Person_ID_Mother, UniqPregID, hit FROM flagged
),
counts AS (
  SELECT Org_Level, Org_Code, 'CO_36_Weeks' AS Indicator,
         count(DISTINCT CASE WHEN hit THEN (Person_ID_Mother, UniqPregID) END) AS numerator,
         count(DISTINCT (Person_ID_Mother, UniqPregID)) AS denominator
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
