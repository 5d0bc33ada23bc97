-- Peer group of each open trust at the newest month end, with the unknown default.
WITH rp AS (SELECT max(RPStartDate) AS s, last_day(max(RPStartDate)) AS e FROM submissions),
trusts AS (
  SELECT DISTINCT ORG_CODE AS trust_code FROM org_units CROSS JOIN rp
  WHERE ORG_TYPE_CODE = 'TR' AND ORG_OPEN_DATE <= rp.e AND (ORG_CLOSE_DATE IS NULL OR ORG_CLOSE_DATE >= rp.e)
),
a AS (
  SELECT REL_FROM_ORG_CODE AS trust_code, REL_TO_ORG_CODE AS g, REL_OPEN_DATE AS o, REL_CLOSE_DATE AS c,
         (REL_CLOSE_DATE IS NULL OR REL_CLOSE_DATE >= rp.e) AS is_open
  FROM org_links CROSS JOIN rp
  WHERE REL_TYPE_CODE = 'MB' AND REL_FROM_ORG_TYPE_CODE = 'TR' AND REL_OPEN_DATE <= rp.e
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trust_code
    ORDER BY is_open DESC, CASE WHEN is_open THEN NULL ELSE c END DESC NULLS FIRST, o DESC, g ASC) AS n
  FROM a
),
names AS (
  SELECT ORG_CODE, NAME, row_number() OVER (PARTITION BY ORG_CODE ORDER BY
    (BUSINESS_START_DATE <= rp.e AND (BUSINESS_END_DATE IS NULL OR BUSINESS_END_DATE >= rp.e)) DESC,
    BUSINESS_START_DATE DESC, NAME) AS n
  FROM org_units CROSS JOIN rp WHERE ORG_TYPE_CODE = 'MB'
)
SELECT t.trust_code, r.g AS peer_group_code,
       CASE WHEN r.g IS NULL THEN 'Group 6. Unknown' ELSE nm.NAME END AS peer_group_name
FROM trusts t
LEFT JOIN ranked r ON r.trust_code = t.trust_code AND r.n = 1
LEFT JOIN names nm ON nm.ORG_CODE = r.g AND nm.n = 1
