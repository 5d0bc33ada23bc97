-- CO reading within 7 days of each pregnancy's booking in the newest month, same day first, then latest.
WITH rp AS (SELECT max(RPStartDate) AS s FROM submissions),
anchors AS (
  SELECT Person_ID_Mother, UniqPregID, AntenatalAppDate AS anchor_date FROM (
    SELECT b.*, row_number() OVER (PARTITION BY Person_ID_Mother, UniqPregID
                                   ORDER BY AntenatalAppDate DESC NULLS LAST, RecordNumber DESC, MSD101_ID DESC) AS n
    FROM bookings b CROSS JOIN rp WHERE b.RPStartDate = rp.s
  ) WHERE n = 1 AND AntenatalAppDate IS NOT NULL
),
r AS (
  SELECT a.Person_ID_Mother, a.UniqPregID, c.CContactDate AS reading_date, TRY_CAST(a.ObsValue AS DOUBLE) AS co_ppm, a.UCUMUnit AS unit
  FROM contact_activities a
  JOIN contacts c ON c.Person_ID_Mother = a.Person_ID_Mother AND c.UniqPregID = a.UniqPregID
                 AND c.CareConID = a.CareConID AND c.UniqSubmissionID = a.UniqSubmissionID
  WHERE a.ObsCode = '251900003'
  UNION ALL
  SELECT Person_ID_Mother, UniqPregID, ClinInterDateMother, TRY_CAST(ObsValue AS DOUBLE), UCUMUnit
  FROM labour_activities WHERE ObsCode = '251900003'
),
readings AS (
  SELECT * FROM r WHERE co_ppm >= 0 AND reading_date IS NOT NULL
    AND ends_with(substring(upper(regexp_replace(unit, '[^A-Za-z]', '', 'g')), 1, 5), 'PPM')
),
near AS (
  SELECT a.Person_ID_Mother, a.UniqPregID, a.anchor_date, r.reading_date, r.co_ppm,
         row_number() OVER (PARTITION BY a.Person_ID_Mother, a.UniqPregID
                            ORDER BY (r.reading_date = a.anchor_date) DESC, r.reading_date DESC, r.co_ppm DESC) AS n
  FROM anchors a JOIN readings r ON r.Person_ID_Mother = a.Person_ID_Mother AND r.UniqPregID = a.UniqPregID
  WHERE abs(date_diff('day', a.anchor_date, r.reading_date)) <= 7
)
SELECT Person_ID_Mother, UniqPregID, anchor_date, reading_date, co_ppm FROM near WHERE n = 1
