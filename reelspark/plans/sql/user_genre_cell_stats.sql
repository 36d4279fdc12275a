-- Every (genres, user) cell: size, mean, dense flag.
WITH j AS (SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title, m.genres FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id)
SELECT genres, user_id, count(*) AS n_rows, avg(rating) AS mean_rating, count(*) >= 4 AS dense
FROM j GROUP BY genres, user_id
