-- Ethnic group per mother and provider from her latest demographic row up to the newest month.
WITH rp AS (SELECT max(RPStartDate) AS s FROM submissions),
ranked AS (
  SELECT m.*, row_number() OVER (PARTITION BY Person_ID_Mother, OrgCodeProvider
                                 ORDER BY RPStartDate DESC, RecordNumber DESC, MSD001_ID DESC) AS n
  FROM mothers m CROSS JOIN rp WHERE m.RPStartDate <= rp.s
)
SELECT Person_ID_Mother, OrgCodeProvider, EthnicCategoryMother,
  CASE WHEN EthnicCategoryMother IN ('A', 'B', 'C') THEN 'White'
       WHEN EthnicCategoryMother IN ('G', 'R', 'S') THEN 'Other'
       WHEN EthnicCategoryMother IN ('D', 'E', 'F', 'H', 'J', 'K', 'L', 'M', 'N', 'P') THEN 'BAME'
       ELSE 'Missing_Unknown' END AS ethnic_group
FROM ranked WHERE n = 1
