-- Trusts with more than one (trust, system, region) combination in the hierarchy at the newest month end.
WITH rp AS (SELECT max(RPStartDate) AS s, last_day(max(RPStartDate)) AS e FROM submissions),
u AS (
  SELECT ORG_CODE, ORG_TYPE_CODE FROM org_units CROSS JOIN rp
  WHERE BUSINESS_START_DATE <= rp.e AND (BUSINESS_END_DATE IS NULL OR BUSINESS_END_DATE >= rp.e)
    AND ORG_OPEN_DATE <= rp.e AND (ORG_CLOSE_DATE IS NULL OR ORG_CLOSE_DATE >= rp.e)
),
l AS (
  SELECT DISTINCT REL_FROM_ORG_CODE AS c, REL_TO_ORG_CODE AS p, REL_FROM_ORG_TYPE_CODE AS ct, REL_TO_ORG_TYPE_CODE AS pt
  FROM org_links CROSS JOIN rp
  WHERE REL_OPEN_DATE <= rp.e AND (REL_CLOSE_DATE IS NULL OR REL_CLOSE_DATE >= rp.e)
),
trusts AS (
  SELECT DISTINCT t.ORG_CODE AS trust_code FROM u t
  JOIN l ON l.p = t.ORG_CODE AND l.ct = 'TS' AND l.pt = 'TR'
  JOIN u s ON s.ORG_CODE = l.c AND s.ORG_TYPE_CODE = 'TS'
  WHERE t.ORG_TYPE_CODE = 'TR'
),
combos AS (
  SELECT DISTINCT t.trust_code, st.ORG_CODE AS system_code, r.ORG_CODE AS region_code
  FROM trusts t
  LEFT JOIN l ts ON ts.c = t.trust_code AND ts.ct = 'TR' AND ts.pt = 'ST'
  LEFT JOIN u st ON st.ORG_CODE = ts.p AND st.ORG_TYPE_CODE = 'ST'
  LEFT JOIN l sr ON sr.c = st.ORG_CODE AND sr.ct = 'ST' AND sr.pt = 'CE'
  LEFT JOIN u r ON r.ORG_CODE = sr.p AND r.ORG_TYPE_CODE = 'CE'
)
SELECT trust_code, count(*) AS combinations FROM combos GROUP BY trust_code HAVING count(*) > 1
