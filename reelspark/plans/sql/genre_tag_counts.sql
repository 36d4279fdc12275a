-- Rows whose genres contain each quiz tag as a literal substring.
WITH j AS (SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title, m.genres FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id),
tags AS (SELECT * FROM (VALUES ('Drama'), ('Comedy'), ('Thriller'), ('Romance')) v(tag))
SELECT tags.tag, count(j.genres) AS n_rows
FROM tags LEFT JOIN j ON contains(j.genres, tags.tag) GROUP BY tags.tag
