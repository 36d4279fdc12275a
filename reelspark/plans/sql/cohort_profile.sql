-- The harsh, active cohort (mean < 3.0, activity rank > 0.9 of the top rank) against all users.
WITH u AS (SELECT user_id, count(*) FILTER (WHERE user_id <> 0) AS total, count(rating) AS n_rated,
                  sum(rating) AS rating_sum, avg(rating) AS user_mean FROM ratings GROUP BY user_id),
r AS (SELECT *, rank() OVER (ORDER BY total) + (count(*) OVER (PARTITION BY total) - 1) / 2.0 AS ar FROM u),
c AS (SELECT user_id FROM r WHERE user_mean < 3.0 AND ar > 0.9 * (SELECT max(ar) FROM r)),
p AS (SELECT 'all_users' AS population, * FROM u
      UNION ALL SELECT 'cohort', * FROM u WHERE user_id IN (SELECT user_id FROM c)),
names AS (SELECT * FROM (VALUES ('all_users'), ('cohort')) v(population))
SELECT names.population, count(p.user_id) AS n_users, coalesce(sum(p.total), 0)::BIGINT AS total_ratings,
       avg(p.total) AS mean_activity, avg(p.user_mean) AS mean_of_user_means,
       sum(p.rating_sum) / sum(p.n_rated) AS rating_mean
FROM names LEFT JOIN p ON names.population = p.population GROUP BY names.population
