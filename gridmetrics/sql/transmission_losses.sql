-- Annual transmission losses per line.
SELECT model, timestamp, name, coalesce(sum(value), 0) AS loss_gwh
FROM fa WHERE object = 'lines' AND property = 'Loss' GROUP BY ALL
