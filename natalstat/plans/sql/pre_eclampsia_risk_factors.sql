WITH month AS (SELECT max(RPStartDate) AS rp FROM submissions),
reached AS (
  SELECT DISTINCT Person_ID_Mother, UniqPregID FROM bookings, month
  WHERE RPStartDate = rp AND GestAgeBooking > 0 AND AntenatalAppDate + 119 - GestAgeBooking BETWEEN rp AND last_day(rp)
    AND (DischargeDateMatService IS NULL OR DischargeDateMatService >= rp)
),
history AS (
  SELECT b.* FROM bookings b JOIN reached USING (Person_ID_Mother, UniqPregID), month WHERE b.RPStartDate <= rp
),
records AS (
  SELECT m.* FROM mother_records m JOIN reached USING (Person_ID_Mother, UniqPregID), month WHERE m.RPStartDate <= rp
),
first_seen AS (
  SELECT Person_ID_Mother, UniqPregID, min(AntenatalAppDate) AS first_date FROM history GROUP BY ALL
),
bmi AS (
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
),
heavy AS (
  SELECT Person_ID_Mother, UniqPregID, CareConID, UniqSubmissionID FROM bmi WHERE bmi >= 35
  UNION
  SELECT Person_ID_Mother, UniqPregID, CareConID, UniqSubmissionID FROM contact_activities WHERE FindingCode = '408512008'
),
weighed AS (
  SELECT c.Person_ID_Mother, c.UniqPregID, c.CContactDate AS day
  FROM contacts c JOIN heavy USING (Person_ID_Mother, UniqPregID, CareConID, UniqSubmissionID), month WHERE c.RPStartDate <= rp
  UNION
  SELECT Person_ID_Mother, UniqPregID, DiagDate FROM records WHERE Diag = '408512008'
)
SELECT DISTINCT Person_ID_Mother, UniqPregID, l.Item AS factor, CAST(l.Number AS INT) AS weight
FROM records r JOIN reference_lists l ON l.ListName = 'risk_factor_codes' AND l.Text = r.SourceTable AND l.Code IN (r.Diag, r.PrevDiag, r.Situation)
UNION
SELECT Person_ID_Mother, UniqPregID, 'First pregnancy', 1 FROM history WHERE PreviousLiveBirths + PreviousStillBirths = 0
UNION
SELECT Person_ID_Mother, UniqPregID, 'Multiple pregnancy', 1 FROM records WHERE NoFetusesDatingUltrasound > 1
UNION
SELECT h.Person_ID_Mother, h.UniqPregID, 'Aged 40 or over', 1
FROM history h JOIN mothers m ON m.Person_ID_Mother = h.Person_ID_Mother AND m.UniqSubmissionID = h.UniqSubmissionID
WHERE h.EDDAgreed >= m.PersonBirthDateMother + INTERVAL 40 YEAR
UNION
SELECT Person_ID_Mother, UniqPregID, 'BMI 35 or over', 1
FROM weighed JOIN first_seen USING (Person_ID_Mother, UniqPregID) WHERE abs(date_diff('day', first_date, day)) <= 6
