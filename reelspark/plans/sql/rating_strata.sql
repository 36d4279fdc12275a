-- Quartile strata (distinct interpolated cut points, right-closed, minimum in the first) and quotas.
WITH v AS (SELECT rating FROM ratings WHERE rating IS NOT NULL),
q AS (SELECT unnest(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0])) AS c FROM v),
o AS (SELECT c, row_number() OVER (ORDER BY c) AS i FROM (SELECT DISTINCT c FROM q)),
m AS (SELECT count(*) AS m FROM o),
s AS (SELECT CAST(o1.i AS INTEGER) AS stratum, o1.c AS lower, o2.c AS upper FROM o o1 JOIN o o2 ON o2.i = o1.i + 1
      UNION ALL SELECT 1, o.c, o.c FROM o, m WHERE m.m = 1),
a AS (SELECT v.rating, CAST(1 + (SELECT count(*) FROM o, m WHERE o.i > 1 AND o.i < m.m AND o.c < v.rating) AS INTEGER) AS stratum FROM v)
SELECT s.stratum, s.lower, s.upper, count(a.rating) AS n,
       (count(a.rating) + 9) // 10 AS quota_10, (count(a.rating) + 4) // 5 AS quota_20
FROM s LEFT JOIN a ON a.stratum = s.stratum GROUP BY s.stratum, s.lower, s.upper
