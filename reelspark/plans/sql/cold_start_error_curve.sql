WITH clean AS (
  SELECT user_id, movie_id, rating, rated_at
  FROM ratings
  WHERE rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
    AND rated_at >= epoch(TIMESTAMP '1996-01-01') AND rated_at < epoch(TIMESTAMP '2009-01-05')
    AND user_id <> 0
    AND movie_id IN (SELECT movie_id FROM movies)
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
), known AS (
  SELECT user_id, rating,
         avg(rating) OVER (ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS average,
         avg(rating) OVER (PARTITION BY movie_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS movie,
         avg(rating) OVER (PARTITION BY user_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS own,
         count(*) OVER (PARTITION BY user_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_before
  FROM clean
), filled AS (
  SELECT n_before, rating, average, coalesce(movie, average) AS movie, coalesce(own, average) AS own
  FROM known
  WHERE average IS NOT NULL
)
SELECT n_before, count(*) AS n_ratings,
       sqrt(avg((rating - average) ** 2)) AS rmse_average,
       sqrt(avg((rating - movie) ** 2)) AS rmse_movie,
       sqrt(avg((rating - own) ** 2)) AS rmse_user,
       sqrt(avg((rating - (own + movie) / 2) ** 2)) AS rmse_both
FROM filled
GROUP BY n_before
