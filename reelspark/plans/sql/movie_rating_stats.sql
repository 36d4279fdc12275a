-- Per movie id statistics over the ratings table.
SELECT movie_id, count(*) AS n_rows, count(rating) AS n_rated, avg(rating) AS mean_rating,
       stddev_samp(rating) AS sd_rating, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings GROUP BY movie_id
