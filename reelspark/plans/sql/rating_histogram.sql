-- 30 bins centred on multiples of w = range / 29, right-closed, empty bins included.
WITH v AS (SELECT rating FROM ratings WHERE rating IS NOT NULL),
b AS (SELECT min(rating) AS lo, max(rating) AS hi, (max(rating) - min(rating)) / 29 AS w FROM v),
k AS (SELECT CAST(ceil(v.rating / b.w - 0.5) AS BIGINT) AS k FROM v, b WHERE b.w > 0),
every AS (SELECT unnest(range(CAST(ceil(lo / w - 0.5) AS BIGINT), CAST(ceil(hi / w - 0.5) AS BIGINT) + 1)) AS k, w FROM b WHERE w > 0),
c AS (SELECT k, count(*) AS n FROM k GROUP BY k)
SELECT every.k * every.w AS bin_center, (every.k - 0.5) * every.w AS x_min, (every.k + 0.5) * every.w AS x_max,
       coalesce(c.n, 0) AS n
FROM every LEFT JOIN c ON every.k = c.k
UNION ALL
SELECT lo, lo, lo, (SELECT count(*) FROM v) FROM b WHERE w = 0
