-- Per expected provider and record table: did its latest submission for the newest month send rows.
WITH rp AS (SELECT max(RPStartDate) AS s FROM submissions),
providers AS (
  SELECT DISTINCT OrgCodeProvider FROM submissions CROSS JOIN rp
  WHERE RPStartDate BETWEEN (rp.s - INTERVAL 6 MONTH)::DATE AND rp.s
),
latest AS (
  SELECT OrgCodeProvider, max(UniqSubmissionID) AS sid FROM submissions CROSS JOIN rp WHERE RPStartDate = rp.s GROUP BY 1
),
tables(source_table) AS (
  VALUES ('mothers'), ('bookings'), ('care_plans'), ('contacts'), ('contact_activities'), ('labours'), ('labour_activities'), ('babies')
),
sent AS (
  SELECT 'mothers' AS t, UniqSubmissionID FROM mothers, rp WHERE RPStartDate = rp.s
  UNION SELECT 'bookings', UniqSubmissionID FROM bookings, rp WHERE RPStartDate = rp.s
  UNION SELECT 'care_plans', UniqSubmissionID FROM care_plans, rp WHERE RPStartDate = rp.s
  UNION SELECT 'contacts', UniqSubmissionID FROM contacts, rp WHERE RPStartDate = rp.s
  UNION SELECT 'contact_activities', UniqSubmissionID FROM contact_activities, rp WHERE RPStartDate = rp.s
  UNION SELECT 'labours', UniqSubmissionID FROM labours, rp WHERE RPStartDate = rp.s
  UNION SELECT 'labour_activities', UniqSubmissionID FROM labour_activities, rp WHERE RPStartDate = rp.s
  UNION SELECT 'babies', UniqSubmissionID FROM babies, rp WHERE RPStartDate = rp.s
)
SELECT p.OrgCodeProvider, t.source_table,
  CAST(CASE WHEN EXISTS (SELECT 1 FROM latest l JOIN sent s ON s.UniqSubmissionID = l.sid
                         WHERE l.OrgCodeProvider = p.OrgCodeProvider AND s.t = t.source_table) THEN 1 ELSE 0 END AS INTEGER) AS submitted
FROM (SELECT OrgCodeProvider FROM providers UNION SELECT OrgCodeProvider FROM latest) p CROSS JOIN tables t
