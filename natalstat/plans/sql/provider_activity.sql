-- Rounded bookings, births and deliveries per provider with bookings in the newest month.
WITH rp AS (SELECT max(RPStartDate) AS s, last_day(max(RPStartDate)) AS e FROM submissions),
latest AS (SELECT max(UniqSubmissionID) AS sid FROM submissions CROSS JOIN rp WHERE RPStartDate = rp.s GROUP BY OrgCodeProvider),
bk AS (
  SELECT b.OrgCodeProvider, count(DISTINCT b.Person_ID_Mother) AS n
  FROM bookings b JOIN latest l ON l.sid = b.UniqSubmissionID CROSS JOIN rp
  WHERE b.RPStartDate = rp.s AND b.AntenatalAppDate BETWEEN rp.s AND rp.e GROUP BY 1
),
bb AS (
  SELECT b.* FROM babies b JOIN latest l ON l.sid = b.UniqSubmissionID CROSS JOIN rp
  WHERE b.RPStartDate = rp.s AND b.PersonBirthDateBaby BETWEEN rp.s AND rp.e
),
br AS (SELECT OrgCodeProvider, count(DISTINCT Person_ID_Baby) AS n FROM bb GROUP BY 1),
dl AS (
  SELECT lb.OrgCodeProvider, count(DISTINCT lb.Person_ID_Mother) AS n
  FROM labours lb JOIN latest l ON l.sid = lb.UniqSubmissionID CROSS JOIN rp
  WHERE lb.RPStartDate = rp.s
    AND EXISTS (SELECT 1 FROM bb WHERE bb.LabourDeliveryID = lb.LabourDeliveryID AND bb.UniqSubmissionID = lb.UniqSubmissionID)
  GROUP BY 1
),
j AS (
  SELECT bk.OrgCodeProvider, bk.n AS b, coalesce(br.n, 0) AS r, coalesce(dl.n, 0) AS d
  FROM bk LEFT JOIN br USING (OrgCodeProvider) LEFT JOIN dl USING (OrgCodeProvider) WHERE bk.n > 0
)
SELECT OrgCodeProvider,
  CAST(CASE WHEN b BETWEEN 1 AND 7 THEN 5 ELSE ((b + 2) // 5) * 5 END AS BIGINT) AS bookings,
  CAST(CASE WHEN r BETWEEN 1 AND 7 THEN 5 ELSE ((r + 2) // 5) * 5 END AS BIGINT) AS births,
  CAST(CASE WHEN d BETWEEN 1 AND 7 THEN 5 ELSE ((d + 2) // 5) * 5 END AS BIGINT) AS deliveries,
  CAST(count(*) OVER () AS BIGINT) AS providers
FROM j
