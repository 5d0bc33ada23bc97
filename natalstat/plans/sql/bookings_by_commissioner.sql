WITH latest AS (
  SELECT max(UniqSubmissionID) AS id FROM submissions GROUP BY OrgCodeProvider, RPStartDate
),
booked AS (
  SELECT RPStartDate, last_day(RPStartDate) AS month_end, UniqSubmissionID, RecordNumber, Person_ID_Mother
  FROM bookings
  WHERE UniqSubmissionID IN (SELECT id FROM latest) AND AntenatalAppDate BETWEEN RPStartDate AND last_day(RPStartDate)
),
placed AS (
  SELECT b.*, coalesce(CASE WHEN b.RPStartDate < DATE '2022-07-01' THEN r.CCGResponsibilityMother ELSE r.OrgIDSubICBLocGP END, 'Unknown') AS commissioner
  FROM booked b
  LEFT JOIN mother_records r
    ON r.SourceTable = 'MSD002' AND r.UniqSubmissionID = b.UniqSubmissionID AND r.RecordNumber = b.RecordNumber
   AND (r.EndDateGMPReg IS NULL OR (r.EndDateGMPReg > b.month_end AND (r.StartDateGMPReg IS NULL OR r.StartDateGMPReg < b.month_end)))
),
counted AS (
  SELECT RPStartDate, month_end, commissioner, count(DISTINCT Person_ID_Mother) AS n FROM placed GROUP BY ALL
)
SELECT
  RPStartDate,
  commissioner,
  coalesce((
    SELECT first(l.Name ORDER BY l.StartDate DESC, l.Name) FROM reference_lists l
    WHERE l.ListName = 'commissioners' AND l.Code = c.commissioner AND l.StartDate <= c.month_end AND (l.EndDate IS NULL OR l.EndDate > c.month_end)
  ), 'Unknown') AS name,
  CAST(CASE WHEN n BETWEEN 1 AND 7 THEN 5 ELSE 5 * floor((n + 2) / 5) END AS BIGINT) AS women
FROM counted c
