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
others AS (
  SELECT *,
    (sum(rating) OVER () - rating) / nullif(count(*) OVER () - 1, 0) AS rest,
    (sum(rating) OVER m - rating) / nullif(count(*) OVER m - 1, 0) AS movie,
    (sum(rating) OVER u - rating) / nullif(count(*) OVER u - 1, 0) AS "user",
    (sum(rating) OVER g - rating) / nullif(count(*) OVER g - 1, 0) AS genre,
    (sum(rating) OVER cell - rating) / nullif(count(*) OVER cell - 1, 0) AS own,
    count(*) OVER cell - 1 AS n_own
  FROM c
  WINDOW m AS (PARTITION BY movie_id), u AS (PARTITION BY user_id), g AS (PARTITION BY genres),
    cell AS (PARTITION BY user_id, genres)
),
means AS (
  SELECT *, coalesce(movie, rest) AS movie_mean_rating, coalesce("user", rest) AS user_mean_rating,
    coalesce(genre, rest) AS genre_mean_rating
  FROM others
)
SELECT user_id, movie_id, rating, movie_mean_rating, user_mean_rating, genre_mean_rating,
  CASE WHEN n_own >= 4 THEN own ELSE (user_mean_rating + movie_mean_rating) / 2 END AS user_genre_mean,
  TRY_CAST(nullif(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS year
FROM means
