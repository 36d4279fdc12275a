-- Users with mean below 3.0 and activity rank above 0.9 of the largest rank.
WITH u AS (SELECT user_id, count(*) FILTER (WHERE user_id <> 0) AS total_ratings, avg(rating) AS mean_rating
           FROM ratings GROUP BY user_id),
r AS (SELECT *, rank() OVER (ORDER BY total_ratings) + (count(*) OVER (PARTITION BY total_ratings) - 1) / 2.0 AS activity_rank FROM u)
SELECT user_id, total_ratings, mean_rating, activity_rank FROM r
WHERE mean_rating < 3.0 AND activity_rank > 0.9 * (SELECT max(activity_rank) FROM r)
