-- Body mass index per contact from a recorded value or from weight and height recorded at that contact.
WITH k AS (
  SELECT Person_ID_Mother, UniqPregID, CareConID, UniqSubmissionID, MSD202_ID, ObsCode,
    CASE ObsCode
      WHEN '60621009' THEN TRY_CAST(ObsValue AS DOUBLE)
      WHEN '27113001' THEN CASE WHEN lower(trim(UCUMUnit)) = 'g' THEN TRY_CAST(ObsValue AS DOUBLE) / 1000.0
                                ELSE TRY_CAST(ObsValue AS DOUBLE) END
      WHEN '50373000' THEN CASE WHEN lower(trim(UCUMUnit)) = 'cm' THEN TRY_CAST(ObsValue AS DOUBLE) / 100.0
                                WHEN lower(trim(UCUMUnit)) = 'in' THEN TRY_CAST(ObsValue AS DOUBLE) * 0.0254
                                WHEN TRY_CAST(ObsValue AS DOUBLE) > 80 THEN TRY_CAST(ObsValue AS DOUBLE) / 100.0
                                ELSE TRY_CAST(ObsValue AS DOUBLE) END
    END AS v
  FROM contact_activities WHERE ObsCode IN ('60621009', '27113001', '50373000')
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY Person_ID_Mother, UniqPregID, CareConID, UniqSubmissionID, ObsCode
                                 ORDER BY MSD202_ID DESC, v DESC) AS n
    FROM k WHERE v IS NOT NULL
  ) WHERE n = 1
),
wide AS (
  SELECT Person_ID_Mother, UniqPregID, CareConID, UniqSubmissionID,
    max(CASE WHEN ObsCode = '60621009' THEN v END) AS recorded,
    max(CASE WHEN ObsCode = '27113001' THEN v END) AS w,
    max(CASE WHEN ObsCode = '50373000' THEN v END) AS h
  FROM best GROUP BY ALL
),
calc AS (
  SELECT *, CASE WHEN w IS NOT NULL AND h IS NOT NULL AND h <> 0
                 THEN CAST(round(CAST(w / (h * h) AS DECIMAL(30, 10)), 1) AS DOUBLE) END AS calculated
  FROM wide
)
SELECT Person_ID_Mother, UniqPregID, CareConID, UniqSubmissionID, recorded, calculated,
  CASE WHEN recorded IS NOT NULL AND calculated IS NOT NULL THEN CASE WHEN abs(recorded - calculated) <= 2 THEN recorded END
       WHEN recorded IS NOT NULL THEN recorded
       WHEN calculated <= 100 THEN calculated END AS bmi
FROM calc WHERE recorded IS NOT NULL OR calculated IS NOT NULL
