-- The most rated title; ties to the smallest title, null last.
WITH j AS (SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title, m.genres FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id)
SELECT title, count(*) FILTER (WHERE user_id <> 0) AS total_ratings
FROM j GROUP BY title ORDER BY total_ratings DESC, title ASC NULLS LAST LIMIT 1
