-- Latest submission per provider for the newest month and its one-hop merged provider.
WITH rp AS (SELECT max(RPStartDate) AS s, last_day(max(RPStartDate)) AS e FROM submissions),
latest AS (
  SELECT s.OrgCodeProvider, s.UniqSubmissionID, s.SubmittedAt
  FROM submissions s CROSS JOIN rp
  WHERE s.RPStartDate = rp.s
    AND s.UniqSubmissionID = (SELECT max(x.UniqSubmissionID) FROM submissions x
                              WHERE x.OrgCodeProvider = s.OrgCodeProvider AND x.RPStartDate = rp.s)
),
edges AS (
  SELECT DISTINCT REL_TO_ORG_CODE AS pred, REL_FROM_ORG_CODE AS succ
  FROM org_links CROSS JOIN rp
  WHERE REL_TYPE_CODE = 'P' AND REL_OPEN_DATE < rp.e AND (REL_CLOSE_DATE IS NULL OR rp.e <= REL_CLOSE_DATE)
)
SELECT DISTINCT l.OrgCodeProvider, coalesce(e.succ, l.OrgCodeProvider) AS merged_provider, l.UniqSubmissionID, l.SubmittedAt
FROM latest l LEFT JOIN edges e ON e.pred = l.OrgCodeProvider
