-- Latest antenatal continuity-of-carer answer recorded by day 203, per day-203 cohort pregnancy of the newest month.
WITH rp AS (SELECT max(RPStartDate) AS s, last_day(max(RPStartDate)) AS e FROM submissions),
ranked AS (
  SELECT b.*, row_number() OVER (PARTITION BY Person_ID_Mother, UniqPregID
                                 ORDER BY AntenatalAppDate DESC, RecordNumber DESC, MSD101_ID DESC) AS n
  FROM bookings b CROSS JOIN rp
  WHERE b.RPStartDate = rp.s AND b.GestAgeBooking > 0 AND b.AntenatalAppDate IS NOT NULL
),
cohort AS (
  SELECT * FROM ranked CROSS JOIN rp
  WHERE n = 1 AND CAST(AntenatalAppDate + (203 - GestAgeBooking) AS DATE) BETWEEN rp.s AND rp.e
    AND (DischargeDateMatService IS NULL OR DischargeDateMatService > CAST(AntenatalAppDate + (203 - GestAgeBooking) AS DATE))
),
cand AS (
  SELECT c.Person_ID_Mother, c.UniqPregID, p.CarePlanDate, p.ContCarePathInd, p.CareProfLID, p.TeamLocalID,
         row_number() OVER (PARTITION BY c.Person_ID_Mother, c.UniqPregID
                            ORDER BY p.CarePlanDate DESC, p.RecordNumber DESC, p.MSD102_ID DESC) AS n
  FROM cohort c
  JOIN care_plans p ON p.Person_ID_Mother = c.Person_ID_Mother AND p.UniqPregID = c.UniqPregID
  CROSS JOIN rp
  WHERE p.RPStartDate <= rp.s AND p.CarePlanType = '05' AND p.ContCarePathInd IS NOT NULL
    AND c.GestAgeBooking + date_diff('day', c.AntenatalAppDate, p.CarePlanDate) <= 203
)
SELECT c.Person_ID_Mother, c.UniqPregID, k.CarePlanDate AS plan_date, upper(k.ContCarePathInd) AS answer,
       k.CareProfLID, k.TeamLocalID
FROM cohort c LEFT JOIN cand k ON k.Person_ID_Mother = c.Person_ID_Mother AND k.UniqPregID = c.UniqPregID AND k.n = 1
