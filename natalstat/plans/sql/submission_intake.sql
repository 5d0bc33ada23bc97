-- Rows of the newest month per record table, provider and intake status.
WITH rp AS (SELECT max(RPStartDate) AS s FROM submissions),
newest AS (SELECT OrgCodeProvider, RPStartDate, max(UniqSubmissionID) AS sid FROM submissions GROUP BY 1, 2),
rows_all AS (
  SELECT 'mothers' AS source_table, UniqSubmissionID, OrgCodeProvider, RPStartDate, RPEndDate FROM mothers
  UNION ALL SELECT 'bookings', UniqSubmissionID, OrgCodeProvider, RPStartDate, RPEndDate FROM bookings
  UNION ALL SELECT 'care_plans', UniqSubmissionID, OrgCodeProvider, RPStartDate, RPEndDate FROM care_plans
  UNION ALL SELECT 'contacts', UniqSubmissionID, OrgCodeProvider, RPStartDate, RPEndDate FROM contacts
  UNION ALL SELECT 'contact_activities', UniqSubmissionID, OrgCodeProvider, RPStartDate, RPEndDate FROM contact_activities
  UNION ALL SELECT 'labours', UniqSubmissionID, OrgCodeProvider, RPStartDate, RPEndDate FROM labours
  UNION ALL SELECT 'labour_activities', UniqSubmissionID, OrgCodeProvider, RPStartDate, RPEndDate FROM labour_activities
  UNION ALL SELECT 'babies', UniqSubmissionID, OrgCodeProvider, RPStartDate, RPEndDate FROM babies
),
classified AS (
  SELECT r.source_table, r.OrgCodeProvider,
    CASE
      WHEN s.UniqSubmissionID IS NULL
        OR s.OrgCodeProvider IS DISTINCT FROM r.OrgCodeProvider
        OR s.RPStartDate IS DISTINCT FROM r.RPStartDate
        OR r.RPEndDate IS DISTINCT FROM last_day(r.RPStartDate) THEN 'rejected'
      WHEN r.UniqSubmissionID = n.sid THEN 'accepted'
      ELSE 'superseded'
    END AS status
  FROM rows_all r CROSS JOIN rp
  LEFT JOIN submissions s ON s.UniqSubmissionID = r.UniqSubmissionID
  LEFT JOIN newest n ON n.OrgCodeProvider = s.OrgCodeProvider AND n.RPStartDate = s.RPStartDate
  WHERE r.RPStartDate = rp.s
)
SELECT source_table, OrgCodeProvider, status, count(*) AS rows FROM classified GROUP BY ALL
