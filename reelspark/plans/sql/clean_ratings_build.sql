SELECT user_id, movie_id, rating, rated_at
FROM ratings
WHERE rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
  AND rated_at >= epoch(TIMESTAMP '1996-01-01') AND rated_at < epoch(TIMESTAMP '2009-01-05')
  AND user_id <> 0
  AND movie_id IN (SELECT movie_id FROM movies)
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
