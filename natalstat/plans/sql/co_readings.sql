-- All dated carbon monoxide readings in ppm from contact and labour activities.
WITH r AS (
  SELECT 'contact' AS source, a.MSD202_ID AS source_row_id, a.Person_ID_Mother, a.UniqPregID,
         c.CContactDate AS reading_date, TRY_CAST(a.ObsValue AS DOUBLE) AS co_ppm, a.UCUMUnit AS unit
  FROM contact_activities a
  JOIN contacts c ON c.Person_ID_Mother = a.Person_ID_Mother AND c.UniqPregID = a.UniqPregID
                 AND c.CareConID = a.CareConID AND c.UniqSubmissionID = a.UniqSubmissionID
  WHERE a.ObsCode = '251900003'
  UNION ALL
  SELECT 'labour', MSD302_ID, Person_ID_Mother, UniqPregID, ClinInterDateMother, TRY_CAST(ObsValue AS DOUBLE), UCUMUnit
  FROM labour_activities WHERE ObsCode = '251900003'
)
SELECT source, source_row_id, Person_ID_Mother, UniqPregID, reading_date, co_ppm
FROM r
WHERE co_ppm >= 0 AND reading_date IS NOT NULL
  AND ends_with(substring(upper(regexp_replace(unit, '[^A-Za-z]', '', 'g')), 1, 5), 'PPM')
