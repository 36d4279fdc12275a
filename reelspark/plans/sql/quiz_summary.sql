-- The dataset quiz in one row.
WITH j AS (SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title, m.genres FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id),
top AS (SELECT title, count(*) FILTER (WHERE user_id <> 0) AS c FROM j GROUP BY title
        ORDER BY c DESC, title ASC NULLS LAST LIMIT 1)
SELECT count(*) AS n_rows, CAST(6 AS INTEGER) AS n_columns,
       count(*) FILTER (WHERE rating = 0) AS n_zero, count(*) FILTER (WHERE rating = 3) AS n_three,
       count(DISTINCT movie_id) AS n_movies, count(DISTINCT user_id) AS n_users,
       count(*) FILTER (WHERE contains(genres, 'Drama')) AS n_drama,
       count(*) FILTER (WHERE contains(genres, 'Comedy')) AS n_comedy,
       count(*) FILTER (WHERE contains(genres, 'Thriller')) AS n_thriller,
       count(*) FILTER (WHERE contains(genres, 'Romance')) AS n_romance,
       (SELECT title FROM top) AS top_title, (SELECT c FROM top) AS top_title_count
FROM j
