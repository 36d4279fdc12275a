-- Mean rating by UTC year, month and weekday (Sunday 1) of the rating time.
WITH d AS (SELECT rating, DATE '1970-01-01' + CAST(floor(rated_at / 86400) AS INTEGER) AS day FROM ratings)
SELECT 'year' AS grouping, CAST(year(day) AS INTEGER) AS value, count(*) AS n_rows, avg(rating) AS mean_rating FROM d GROUP BY 2
UNION ALL
SELECT 'month', CAST(month(day) AS INTEGER), count(*), avg(rating) FROM d GROUP BY 2
UNION ALL
SELECT 'weekday', CAST(dayofweek(day) + 1 AS INTEGER), count(*), avg(rating) FROM d GROUP BY 2
