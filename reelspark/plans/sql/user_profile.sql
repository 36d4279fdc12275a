-- Per user: count of rows with a real user, mean and tie-averaged ascending rank of the count.
WITH u AS (SELECT user_id, count(*) FILTER (WHERE user_id <> 0) AS total_ratings, avg(rating) AS mean_rating
           FROM ratings GROUP BY user_id)
SELECT user_id, total_ratings, mean_rating,
       rank() OVER (ORDER BY total_ratings) + (count(*) OVER (PARTITION BY total_ratings) - 1) / 2.0 AS activity_rank
FROM u
