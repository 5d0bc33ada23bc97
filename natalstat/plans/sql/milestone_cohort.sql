-- Pregnancies reaching gestation day 203 within the newest month, from their latest booking row.
WITH rp AS (SELECT max(RPStartDate) AS s, last_day(max(RPStartDate)) AS e FROM submissions),
ranked AS (
  SELECT b.*, row_number() OVER (PARTITION BY Person_ID_Mother, UniqPregID
                                 ORDER BY AntenatalAppDate DESC, RecordNumber DESC, MSD101_ID DESC) AS n
  FROM bookings b CROSS JOIN rp
  WHERE b.RPStartDate = rp.s AND b.GestAgeBooking > 0 AND b.AntenatalAppDate IS NOT NULL
),
chosen AS (SELECT *, CAST(AntenatalAppDate + (203 - GestAgeBooking) AS DATE) AS milestone_date FROM ranked WHERE n = 1)
SELECT Person_ID_Mother, UniqPregID, OrgCodeProvider, AntenatalAppDate, GestAgeBooking, milestone_date
FROM chosen CROSS JOIN rp
WHERE milestone_date BETWEEN rp.s AND rp.e
  AND (DischargeDateMatService IS NULL OR DischargeDateMatService > milestone_date)
