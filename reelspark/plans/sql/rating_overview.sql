-- Overall shape of the ratings table.
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(rating) AS n_rated, avg(rating) AS rating_mean, stddev_samp(rating) AS rating_sd
FROM ratings
