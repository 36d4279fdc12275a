-- Six overlapping genre tags (case-sensitive substring) plus ALL.
WITH j AS (SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title, m.genres FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id),
tags AS (SELECT * FROM (VALUES ('Drama'), ('Film-Noir'), ('Mystery'), ('Horror'), ('Comedy'), ('Children')) v(tag)),
m AS (SELECT tags.tag, j.rating FROM tags JOIN j ON contains(j.genres, tags.tag)
      UNION ALL SELECT 'ALL', rating FROM j),
names AS (SELECT tag FROM tags UNION ALL SELECT 'ALL')
SELECT names.tag, count(m.tag) AS n_rows, avg(m.rating) AS mean_rating, stddev_samp(m.rating) AS sd_rating
FROM names LEFT JOIN m ON names.tag = m.tag GROUP BY names.tag
