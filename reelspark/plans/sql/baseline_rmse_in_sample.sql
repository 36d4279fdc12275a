-- RMSE of the overall mean, user mean and movie mean on the rows that built them.
WITH j AS (SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title, m.genres FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id),
mm AS (SELECT movie_id, avg(rating) AS movie_mean_rating FROM j GROUP BY movie_id),
um AS (SELECT user_id, avg(rating) AS user_mean_rating FROM j GROUP BY user_id),
gm AS (SELECT genres, avg(rating) AS genre_mean_rating FROM j GROUP BY genres),
jj AS (SELECT j.*, mm.movie_mean_rating, um.user_mean_rating, gm.genre_mean_rating,
              TRY_CAST(NULLIF(regexp_extract(j.title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS year
       FROM j JOIN mm ON j.movie_id = mm.movie_id JOIN um ON j.user_id = um.user_id
       JOIN gm ON j.genres IS NOT DISTINCT FROM gm.genres),
c AS (SELECT genres, user_id, count(*) AS n, avg(rating) AS cm, min(movie_id) AS first_movie FROM j GROUP BY genres, user_id),
cf AS (SELECT c.*, (um.user_mean_rating + mm.movie_mean_rating) / 2 AS first_fallback
       FROM c JOIN um ON c.user_id = um.user_id JOIN mm ON c.first_movie = mm.movie_id),
t AS (SELECT jj.* FROM jj WHERE rating IS NOT NULL),
g AS (SELECT avg(rating) AS mu FROM t)
SELECT 'just_the_average' AS method, sqrt(avg((rating - mu) ^ 2)) AS rmse, count(*) AS n_scored FROM t, g
UNION ALL SELECT 'user_mean', sqrt(avg((rating - user_mean_rating) ^ 2)), count(user_mean_rating) FROM t
UNION ALL SELECT 'movie_mean', sqrt(avg((rating - movie_mean_rating) ^ 2)), count(movie_mean_rating) FROM t
