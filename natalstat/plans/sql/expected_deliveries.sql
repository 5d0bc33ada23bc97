-- Expected deliveries per merged provider over the window of the three months ending with the newest month.
WITH rp AS (SELECT max(RPStartDate) AS s, last_day(max(RPStartDate)) AS e FROM submissions),
w AS (
  SELECT (rp.s - INTERVAL 2 MONTH)::DATE AS ws, rp.e AS we,
         CAST(date_diff('day', (rp.s - INTERVAL 2 MONTH)::DATE, rp.e) + 1 AS INTEGER) AS days,
         CASE WHEN month((rp.s - INTERVAL 2 MONTH)::DATE) >= 4 THEN year((rp.s - INTERVAL 2 MONTH)::DATE)
              ELSE year((rp.s - INTERVAL 2 MONTH)::DATE) - 1 END AS fy
  FROM rp
),
edges AS (
  SELECT DISTINCT REL_TO_ORG_CODE AS pred, REL_FROM_ORG_CODE AS succ FROM org_links CROSS JOIN rp
  WHERE REL_TYPE_CODE = 'P' AND REL_OPEN_DATE < rp.e AND (REL_CLOSE_DATE IS NULL OR rp.e <= REL_CLOSE_DATE)
),
submitters AS (
  SELECT s.OrgCodeProvider, coalesce(e.succ, s.OrgCodeProvider) AS merged_provider
  FROM (SELECT OrgCodeProvider FROM submissions CROSS JOIN rp WHERE RPStartDate = rp.s) s
  LEFT JOIN edges e ON e.pred = s.OrgCodeProvider
),
annual AS (
  SELECT coalesce(e.succ, a.org_code) AS merged_provider, sum(a.TotalDeliveries_HES) AS annual
  FROM annual_deliveries a CROSS JOIN w LEFT JOIN edges e ON e.pred = a.org_code
  WHERE a.org_level = 'Provider' AND a.Fyear = w.fy
  GROUP BY 1
)
SELECT s.merged_provider, any_value(w.days) AS window_days,
       CAST(floor(coalesce(sum(a.annual), 0) * any_value(w.days) / 365) AS BIGINT) AS expected
FROM submitters s CROSS JOIN w LEFT JOIN annual a ON a.merged_provider = s.merged_provider
GROUP BY s.merged_provider
