-- Share of pregnancies booked in the newest month with a CO reading no later than 3 days after booking.
WITH rp AS (SELECT max(RPStartDate) AS s, last_day(max(RPStartDate)) AS e FROM submissions),
booked AS (
  SELECT b.* FROM bookings b CROSS JOIN rp WHERE b.RPStartDate = rp.s AND b.AntenatalAppDate BETWEEN rp.s AND rp.e
),
flagged AS (
  SELECT b.OrgCodeProvider, b.Person_ID_Mother, b.UniqPregID,
    EXISTS (
      SELECT 1 FROM contact_activities a
      JOIN contacts c ON c.Person_ID_Mother = a.Person_ID_Mother AND c.UniqPregID = a.UniqPregID
                     AND c.CareConID = a.CareConID AND c.UniqSubmissionID = a.UniqSubmissionID
      CROSS JOIN rp
      WHERE a.Person_ID_Mother = b.Person_ID_Mother AND a.UniqPregID = b.UniqPregID
        AND a.COMonReading IS NOT NULL AND c.RPStartDate <= rp.s AND a.RPStartDate <= rp.s
        AND c.CContactDate <= b.AntenatalAppDate + 3
    ) AS hit
  FROM booked b
),
levels AS (
  SELECT 'Provider' AS Org_Level, OrgCodeProvider AS Org_Code, Person_ID_Mother, UniqPregID, hit FROM flagged
  UNION ALL SELECT 'National', 'ALL', Person_ID_Mother, UniqPregID, hit FROM flagged
),
counts AS (
  SELECT Org_Level, Org_Code, 'CO_Booking' AS Indicator,
         count(DISTINCT CASE WHEN hit THEN (Person_ID_Mother, UniqPregID) END) AS numerator,
         count(DISTINCT (Person_ID_Mother, UniqPregID)) AS denominator
  FROM levels GROUP BY Org_Level, Org_Code
),
rounded AS (
  SELECT *,
    CASE WHEN numerator BETWEEN 1 AND 7 THEN 5 ELSE ((numerator + 2) // 5) * 5 END AS numerator_rounded,
    CASE WHEN denominator BETWEEN 1 AND 7 THEN 5 ELSE ((denominator + 2) // 5) * 5 END AS denominator_rounded
  FROM counts
)
SELECT Org_Level, Org_Code, Indicator,
  CAST(numerator AS BIGINT) AS numerator, CAST(denominator AS BIGINT) AS denominator,
  CAST(numerator_rounded AS BIGINT) AS numerator_rounded, CAST(denominator_rounded AS BIGINT) AS denominator_rounded,
  CASE WHEN denominator_rounded = 0 THEN NULL
       ELSE ((2000 * numerator_rounded + denominator_rounded) // (2 * denominator_rounded)) / 10.0 END AS rate
FROM rounded
