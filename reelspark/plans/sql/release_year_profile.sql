-- Per release year from the first (YYYY) of the title.
WITH j AS (SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title, m.genres FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id)
SELECT TRY_CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS year,
       count(*) FILTER (WHERE user_id <> 0) AS total_ratings, avg(rating) AS mean_rating
FROM j GROUP BY 1
