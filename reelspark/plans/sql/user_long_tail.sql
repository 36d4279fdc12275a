-- User activity against popularity position N - tie-averaged rank.
WITH u AS (SELECT user_id, count(*) FILTER (WHERE user_id <> 0) AS total_ratings, avg(rating) AS mean_rating
           FROM ratings GROUP BY user_id),
r AS (SELECT *, rank() OVER (ORDER BY total_ratings) + (count(*) OVER (PARTITION BY total_ratings) - 1) / 2.0 AS activity_rank,
             count(*) OVER () AS n FROM u)
SELECT user_id, total_ratings, mean_rating, activity_rank, n - activity_rank AS position,
       CASE WHEN n - activity_rank > 0 THEN log10(n - activity_rank) END AS log10_position FROM r
