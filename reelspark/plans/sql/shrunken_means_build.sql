WITH clean AS (
  SELECT user_id, movie_id, rating, rated_at
  FROM ratings
  WHERE rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
    AND rated_at >= epoch(TIMESTAMP '1996-01-01') AND rated_at < epoch(TIMESTAMP '2009-01-05')
    AND user_id <> 0
    AND movie_id IN (SELECT movie_id FROM movies)
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
),
c AS (SELECT clean.*, title, genres FROM clean JOIN movies USING (movie_id)),
keyed AS (
  SELECT 'movie' AS "grouping", CAST(movie_id AS VARCHAR) AS group_value, title, rating FROM c
  UNION ALL SELECT 'user', CAST(user_id AS VARCHAR), NULL, rating FROM c
  UNION ALL SELECT 'genres', genres, NULL, rating FROM c
),
groups AS (
  SELECT "grouping", group_value, any_value(title) AS title, count(*) AS n, avg(rating) AS m, var_pop(rating) * count(*) AS inside
  FROM keyed GROUP BY ALL HAVING count(*) > 0
),
totals AS (
  SELECT "grouping", sum(n) AS total, count(*) AS k, sum(n * m) / sum(n) AS g, sum(inside) / nullif(sum(n) - count(*), 0) AS w,
    sum(n) - sum(n * n) / sum(n) AS spread
  FROM groups GROUP BY "grouping"
),
variances AS (
  SELECT "grouping", any_value(g) AS g, any_value(w) AS w,
    greatest((sum(n * (m - g) ** 2) - (any_value(k) - 1) * any_value(w)) / nullif(any_value(spread), 0), 0) AS a
  FROM groups JOIN totals USING ("grouping") GROUP BY "grouping"
),
shrunken AS (
  SELECT "grouping", group_value, title, n, m,
    CASE WHEN w IS NULL OR a IS NULL OR n * a + w = 0 THEN m ELSE g + (m - g) * n * a / (n * a + w) END AS s
  FROM groups JOIN variances USING ("grouping")
)
SELECT "grouping", group_value, title, n AS n_ratings, m AS mean_rating, s AS shrunken_mean,
  rank() OVER (PARTITION BY "grouping" ORDER BY round(s, 12) DESC) AS rank
FROM shrunken
