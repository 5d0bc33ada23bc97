-- Final successor of each predecessor trust with a single successor, following chains to the end.
WITH RECURSIVE rp AS (SELECT max(RPStartDate) AS s, last_day(max(RPStartDate)) AS e FROM submissions),
edges AS (
  SELECT DISTINCT REL_TO_ORG_CODE AS p, REL_FROM_ORG_CODE AS s
  FROM org_links CROSS JOIN rp
  WHERE REL_IS_CURRENT = 1 AND REL_TYPE_CODE = 'P' AND REL_FROM_ORG_TYPE_CODE = 'TR'
    AND REL_OPEN_DATE <= rp.e AND (REL_CLOSE_DATE IS NULL OR REL_CLOSE_DATE > rp.e)
),
single AS (SELECT p, min(s) AS s FROM edges GROUP BY p HAVING count(DISTINCT s) = 1),
walk(p, cur, depth) AS (
  SELECT p, s, 1 FROM single
  UNION ALL
  SELECT w.p, k.s, w.depth + 1 FROM walk w JOIN single k ON w.cur = k.p WHERE w.depth < 1000
)
SELECT p AS predecessor, cur AS final_successor FROM walk WHERE cur NOT IN (SELECT p FROM single)
