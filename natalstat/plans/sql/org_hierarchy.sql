-- Site to trust to system to region hierarchy valid at the end of the newest month.
WITH rp AS (SELECT max(RPStartDate) AS s, last_day(max(RPStartDate)) AS e FROM submissions),
u AS (
  SELECT ORG_CODE, ORG_TYPE_CODE, upper(trim(NAME)) AS NAME FROM org_units CROSS JOIN rp
  WHERE BUSINESS_START_DATE <= rp.e AND (BUSINESS_END_DATE IS NULL OR BUSINESS_END_DATE >= rp.e)
    AND ORG_OPEN_DATE <= rp.e AND (ORG_CLOSE_DATE IS NULL OR ORG_CLOSE_DATE >= rp.e)
),
l AS (
  SELECT DISTINCT REL_FROM_ORG_CODE AS c, REL_TO_ORG_CODE AS p, REL_FROM_ORG_TYPE_CODE AS ct, REL_TO_ORG_TYPE_CODE AS pt
  FROM org_links CROSS JOIN rp
  WHERE REL_OPEN_DATE <= rp.e AND (REL_CLOSE_DATE IS NULL OR REL_CLOSE_DATE >= rp.e)
),
site_links AS (
  SELECT DISTINCT l.c AS site_code, l.p AS link_trust FROM l
  WHERE l.ct = 'TS' AND l.pt = 'TR' AND l.c IN (SELECT ORG_CODE FROM u WHERE ORG_TYPE_CODE = 'TS')
)
SELECT DISTINCT sl.site_code, t.ORG_CODE AS trust_code, t.NAME AS trust_name,
       st.ORG_CODE AS system_code, st.NAME AS system_name, r.ORG_CODE AS region_code, r.NAME AS region_name
FROM site_links sl
LEFT JOIN u t ON t.ORG_CODE = sl.link_trust AND t.ORG_TYPE_CODE = 'TR'
LEFT JOIN l ts ON ts.c = t.ORG_CODE AND ts.ct = 'TR' AND ts.pt = 'ST'
LEFT JOIN u st ON st.ORG_CODE = ts.p AND st.ORG_TYPE_CODE = 'ST'
LEFT JOIN l sr ON sr.c = st.ORG_CODE AND sr.ct = 'ST' AND sr.pt = 'CE'
LEFT JOIN u r ON r.ORG_CODE = sr.p AND r.ORG_TYPE_CODE = 'CE'
