-- Statistics of the ratings applied to feed rows, with global-mean and per-row fallbacks.
WITH j AS (SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title, m.genres FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id),
g AS (SELECT avg(rating) AS mu FROM j),
mm AS (SELECT movie_id, avg(rating) AS m FROM j GROUP BY movie_id),
um AS (SELECT user_id, avg(rating) AS u FROM j GROUP BY user_id),
gm AS (SELECT genres, avg(rating) AS ge FROM j GROUP BY genres),
c AS (SELECT genres, user_id, count(*) AS n, avg(rating) AS cm FROM j GROUP BY genres, user_id),
n AS (SELECT f.event_id, f.arrival_time, f.user_id, f.movie_id, m.title, m.genres
      FROM rating_feed f LEFT JOIN movies m ON f.movie_id = m.movie_id),
x AS (SELECT n.*, coalesce(mm.m, g.mu) AS movie_mean_rating, coalesce(um.u, g.mu) AS user_mean_rating,
             coalesce(gm.ge, g.mu) AS genre_mean_rating, c.n AS cn, c.cm
      FROM n CROSS JOIN g LEFT JOIN mm ON n.movie_id = mm.movie_id LEFT JOIN um ON n.user_id = um.user_id
      LEFT JOIN gm ON n.genres IS NOT DISTINCT FROM gm.genres
      LEFT JOIN c ON n.genres IS NOT DISTINCT FROM c.genres AND n.user_id = c.user_id)
SELECT event_id, arrival_time, movie_mean_rating, user_mean_rating, genre_mean_rating,
       CASE WHEN cn >= 4 AND cm IS NOT NULL THEN cm ELSE (user_mean_rating + movie_mean_rating) / 2 END AS user_genre_mean,
       TRY_CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS year
FROM x
