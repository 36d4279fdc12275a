-- Title counts against popularity position N - tie-averaged rank.
WITH j AS (SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title, m.genres FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id),
t AS (SELECT title, count(*) FILTER (WHERE user_id <> 0) AS total_ratings FROM j GROUP BY title),
r AS (SELECT *, rank() OVER (ORDER BY total_ratings) + (count(*) OVER (PARTITION BY total_ratings) - 1) / 2.0 AS avg_rank,
             count(*) OVER () AS n FROM t)
SELECT title, total_ratings, avg_rank, n - avg_rank AS position,
       CASE WHEN n - avg_rank > 0 THEN log10(n - avg_rank) END AS log10_position FROM r
