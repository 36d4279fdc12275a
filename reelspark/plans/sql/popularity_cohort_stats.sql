-- Head and tail cohorts of titles and users (ties kept), unweighted spread of their means.
WITH j AS (SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title, m.genres FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id),
t AS (SELECT title, count(*) FILTER (WHERE user_id <> 0) AS total, avg(rating) AS m FROM j GROUP BY title),
tr AS (SELECT *, count(*) OVER () AS n_all,
              rank() OVER (ORDER BY total DESC) - 1 AS n_above,
              rank() OVER (ORDER BY total) - 1 AS n_below FROM t),
u AS (SELECT user_id, count(*) FILTER (WHERE user_id <> 0) AS total, avg(rating) AS m FROM ratings GROUP BY user_id),
ur AS (SELECT *, count(*) OVER () AS n_all,
              rank() OVER (ORDER BY total DESC) - 1 AS n_above,
              rank() OVER (ORDER BY total) - 1 AS n_below FROM u),
c AS (
  SELECT 'titles_all' AS cohort, m FROM tr
  UNION ALL SELECT 'titles_top_100', m FROM tr WHERE n_above < 100
  UNION ALL SELECT 'titles_top_1000', m FROM tr WHERE n_above < 1000
  UNION ALL SELECT 'titles_rest', m FROM tr WHERE n_below < n_all - 1000
  UNION ALL SELECT 'users_all', m FROM ur
  UNION ALL SELECT 'users_top_1000', m FROM ur WHERE n_above < 1000
  UNION ALL SELECT 'users_rest', m FROM ur WHERE n_below < n_all - 1000),
names AS (SELECT * FROM (VALUES ('titles_all'), ('titles_top_100'), ('titles_top_1000'), ('titles_rest'),
                                ('users_all'), ('users_top_1000'), ('users_rest')) v(cohort))
SELECT names.cohort, count(c.cohort) AS n_members, avg(c.m) AS mean_of_means, stddev_samp(c.m) AS sd_of_means
FROM names LEFT JOIN c ON names.cohort = c.cohort GROUP BY names.cohort
