WITH month AS (SELECT max(RPStartDate) AS rp FROM submissions),
latest AS (
  SELECT max(UniqSubmissionID) AS id FROM submissions, month WHERE RPStartDate = rp GROUP BY OrgCodeProvider
),
born AS (
  SELECT * FROM babies, month
  WHERE UniqSubmissionID IN (SELECT id FROM latest) AND PersonBirthDateBaby BETWEEN rp AND last_day(rp) AND GestationLengthBirth BETWEEN 259 AND 315
  QUALIFY row_number() OVER (PARTITION BY Person_ID_Baby ORDER BY UniqSubmissionID DESC, MSD401_ID DESC) = 1
),
evidence AS (
  SELECT b.Person_ID_Baby, a.* EXCLUDE (Person_ID_Baby), try_cast(a.ObsValue AS DOUBLE) AS v, upper(a.UCUMUnit) AS u,
    a.ObsCode IN ('364589006', '636..') OR (a.ObsCode IN ('27113001', '22A..') AND a.ClinInterDateBaby = b.PersonBirthDateBaby) AS weighs
  FROM born b JOIN baby_activities a ON a.UniqSubmissionID = b.UniqSubmissionID AND a.Person_ID_Baby = b.Person_ID_Baby
),
weights AS (
  SELECT Person_ID_Baby, round(CASE WHEN u = 'G' THEN v ELSE v * 1000 END) AS g
  FROM evidence WHERE weighs AND v >= 0 AND u IN ('G', 'KG', 'KILOGRAMS')
  QUALIFY row_number() OVER (PARTITION BY Person_ID_Baby ORDER BY MSD405_ID DESC, g DESC) = 1
),
scores AS (
  SELECT Person_ID_Baby, try_cast(ApgarScore AS DOUBLE) AS score
  FROM evidence WHERE MasterSnomedCTObsCode = '169909004'
  QUALIFY row_number() OVER (PARTITION BY Person_ID_Baby ORDER BY CareActIDBaby, MSD405_ID DESC, score) = 1
)
SELECT
  Person_ID_Baby,
  CASE
    WHEN g BETWEEN 1 AND 1499 THEN 'Under 1500g'
    WHEN g BETWEEN 1500 AND 3999 THEN printf('%dg to %dg', CAST(500 * floor(g / 500) AS INT), CAST(500 * floor(g / 500) + 499 AS INT))
    WHEN g BETWEEN 4000 AND 4999 THEN '4000g to 4999g'
    WHEN g BETWEEN 5000 AND 9998 THEN '5000g and over'
    ELSE 'Missing Value / Value outside reporting parameters'
  END AS weight_band,
  CASE WHEN score BETWEEN 0 AND 6 THEN '0 to 6' WHEN score BETWEEN 7 AND 10 THEN '7 to 10'
    ELSE 'Missing Value / Value outside reporting parameters' END AS apgar_band
FROM born LEFT JOIN weights USING (Person_ID_Baby) LEFT JOIN scores USING (Person_ID_Baby)
