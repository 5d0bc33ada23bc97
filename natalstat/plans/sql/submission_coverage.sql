-- Providers seen in the newest month or the six months before, and whether they submitted for it.
WITH rp AS (SELECT max(RPStartDate) AS s FROM submissions)
SELECT OrgCodeProvider,
       CAST(max(CASE WHEN RPStartDate = rp.s THEN 1 ELSE 0 END) AS INTEGER) AS submitted,
       max(RPStartDate) AS last_period
FROM submissions CROSS JOIN rp
WHERE RPStartDate BETWEEN (rp.s - INTERVAL 6 MONTH)::DATE AND rp.s
GROUP BY OrgCodeProvider
