-- Capacity built by the expansion model per technology and region, with a system row.
, b AS (
    SELECT model, category, region,
           coalesce(sum(value) FILTER (WHERE (weo_tech IS DISTINCT FROM 'Battery' AND property = 'Capacity Built')
                                        OR (weo_tech = 'Battery' AND property = 'Generation Capacity Built')), 0) AS built_mw
    FROM fa WHERE object IN ('generators', 'batteries') AND region IS NOT NULL AND category IS NOT NULL
      AND ((weo_tech IS DISTINCT FROM 'Battery' AND property = 'Capacity Built')
           OR (weo_tech = 'Battery' AND property = 'Generation Capacity Built'))
    GROUP BY ALL
)
SELECT * FROM b UNION ALL SELECT model, category, 'Overall', sum(built_mw) FROM b GROUP BY ALL
