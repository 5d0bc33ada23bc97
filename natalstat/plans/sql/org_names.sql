-- Display name of every organisation that submitted for the newest month.
WITH rp AS (SELECT max(RPStartDate) AS s, last_day(max(RPStartDate)) AS e FROM submissions),
codes AS (SELECT DISTINCT OrgCodeProvider AS org_code FROM submissions CROSS JOIN rp WHERE RPStartDate = rp.s),
ranked AS (
  SELECT ORG_CODE, upper(trim(NAME)) AS name, row_number() OVER (PARTITION BY ORG_CODE ORDER BY
    (BUSINESS_START_DATE <= rp.e AND (BUSINESS_END_DATE IS NULL OR BUSINESS_END_DATE >= rp.e)) DESC,
    BUSINESS_START_DATE DESC, upper(trim(NAME))) AS n
  FROM org_units CROSS JOIN rp
)
SELECT c.org_code, coalesce(r.name, 'Unknown') AS org_name
FROM codes c LEFT JOIN ranked r ON r.ORG_CODE = c.org_code AND r.n = 1
