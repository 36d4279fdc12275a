-- The 10 least rated titles, boundary ties kept.
WITH j AS (SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title, m.genres FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id),
t AS (SELECT title, count(*) FILTER (WHERE user_id <> 0) AS total_ratings, avg(rating) AS mean_rating FROM j GROUP BY title),
r AS (SELECT *, CAST(rank() OVER (ORDER BY total_ratings) AS BIGINT) AS rank FROM t)
SELECT * FROM r WHERE rank <= 10
