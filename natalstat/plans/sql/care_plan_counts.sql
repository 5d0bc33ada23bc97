-- Women with continuity and personalised care plans dated in the newest month, by plan type.
WITH rp AS (SELECT max(RPStartDate) AS s, last_day(max(RPStartDate)) AS e FROM submissions),
latest AS (SELECT max(UniqSubmissionID) AS sid FROM submissions CROSS JOIN rp WHERE RPStartDate = rp.s GROUP BY OrgCodeProvider),
p AS (
  SELECT c.OrgCodeProvider, c.Person_ID_Mother, c.CarePlanType,
         upper(trim(c.ContCarePathInd)) = 'Y' AS coc, upper(trim(c.MatPersCarePlanInd)) = 'Y' AS pcp
  FROM care_plans c JOIN latest l ON l.sid = c.UniqSubmissionID CROSS JOIN rp
  WHERE c.RPStartDate = rp.s AND c.CarePlanDate BETWEEN rp.s AND rp.e
),
m AS (
  SELECT OrgCodeProvider, Person_ID_Mother, 'CoC_Any' AS Measure FROM p WHERE coc
  UNION ALL SELECT OrgCodeProvider, Person_ID_Mother, 'CoC_Antenatal' FROM p WHERE coc AND CarePlanType = '05'
  UNION ALL SELECT OrgCodeProvider, Person_ID_Mother, 'CoC_Birth' FROM p WHERE coc AND CarePlanType = '06'
  UNION ALL SELECT OrgCodeProvider, Person_ID_Mother, 'CoC_Postpartum' FROM p WHERE coc AND CarePlanType = '07'
  UNION ALL SELECT OrgCodeProvider, Person_ID_Mother, 'PCP_Any' FROM p WHERE pcp
  UNION ALL SELECT OrgCodeProvider, Person_ID_Mother, 'PCP_Antenatal' FROM p WHERE pcp AND CarePlanType = '05'
  UNION ALL SELECT OrgCodeProvider, Person_ID_Mother, 'PCP_Birth' FROM p WHERE pcp AND CarePlanType = '06'
  UNION ALL SELECT OrgCodeProvider, Person_ID_Mother, 'PCP_Postpartum' FROM p WHERE pcp AND CarePlanType = '07'
)
SELECT 'Provider' AS Org_Level, OrgCodeProvider AS Org_Code, Measure, count(DISTINCT Person_ID_Mother) AS Final_value FROM m GROUP BY 2, 3
UNION ALL
SELECT 'National', 'ALL', Measure, count(DISTINCT Person_ID_Mother) FROM m GROUP BY 3
