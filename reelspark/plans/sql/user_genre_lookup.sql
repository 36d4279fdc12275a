-- The most active user's rows in exactly the 'Horror' combination.
WITH j AS (SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title, m.genres FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id),
u AS (SELECT user_id, count(*) AS user_rows, avg(rating) AS user_mean FROM j GROUP BY user_id),
top AS (SELECT * FROM u WHERE user_id <> 0 ORDER BY user_rows DESC, user_id LIMIT 1)
SELECT j.user_id, j.movie_id, j.rating, j.rated_at, j.title, j.genres, top.user_rows, top.user_mean
FROM j JOIN top ON j.user_id = top.user_id WHERE j.genres = 'Horror'
