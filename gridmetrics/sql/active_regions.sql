-- Subregions taking part in each scenario: any generator or battery, or a non-zero annual load.
SELECT DISTINCT model, region, subregion FROM fa
WHERE subregion IS NOT NULL
  AND (object IN ('generators', 'batteries') OR (object = 'nodes' AND property = 'Load' AND value <> 0))
