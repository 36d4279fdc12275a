-- Rows of the ratings table breaking each expectation.
WITH c AS (
  SELECT count(*) FILTER (WHERE rating IS NULL) AS null_rating,
         count(*) FILTER (WHERE rating IS NOT NULL AND (rating < 0.5 OR rating > 5)) AS rating_out_of_range,
         count(*) FILTER (WHERE rating >= 0.5 AND rating <= 5 AND rating * 2 <> floor(rating * 2)) AS rating_off_step,
         count(*) FILTER (WHERE rated_at IS NULL) AS null_rated_at,
         count(*) FILTER (WHERE rated_at < 820454400 OR rated_at >= 1231113600) AS rated_at_out_of_span,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings)) AS repeated_row,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM ratings)) AS repeated_key,
         count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM movies)) AS orphan_movie,
         count(*) FILTER (WHERE user_id = 0) AS user_zero
  FROM ratings)
SELECT 'null_rating' AS "check", null_rating AS n_rows FROM c
UNION ALL SELECT 'rating_out_of_range', rating_out_of_range FROM c
UNION ALL SELECT 'rating_off_step', rating_off_step FROM c
UNION ALL SELECT 'null_rated_at', null_rated_at FROM c
UNION ALL SELECT 'rated_at_out_of_span', rated_at_out_of_span FROM c
UNION ALL SELECT 'repeated_row', repeated_row FROM c
UNION ALL SELECT 'repeated_key', repeated_key FROM c
UNION ALL SELECT 'orphan_movie', orphan_movie FROM c
UNION ALL SELECT 'user_zero', user_zero FROM c
