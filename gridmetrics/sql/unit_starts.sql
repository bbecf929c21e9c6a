-- Annual unit starts per technology that has generators.
SELECT model, category, coalesce(sum(value) FILTER (WHERE property = 'Units Started'), 0) AS starts
FROM fa WHERE object IN ('generators', 'batteries') AND category IS NOT NULL
GROUP BY ALL HAVING bool_or(object = 'generators')
