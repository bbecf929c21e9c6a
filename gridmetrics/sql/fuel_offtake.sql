-- Annual fuel offtake (TJ) per fuel category and type.
SELECT model, category, kind, coalesce(sum(value), 0) AS offtake_tj
FROM fa WHERE object = 'fuels' AND property = 'Offtake' AND category IS NOT NULL GROUP BY ALL
