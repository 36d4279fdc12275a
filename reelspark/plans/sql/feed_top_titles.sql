-- Top 10 titles of the deduplicated feed by events, ties kept.
WITH d AS (SELECT * FROM rating_feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time) = 1),
t AS (SELECT m.title, count(*) AS n_events FROM d LEFT JOIN movies m ON d.movie_id = m.movie_id GROUP BY m.title),
r AS (SELECT *, CAST(rank() OVER (ORDER BY n_events DESC) AS BIGINT) AS rank FROM t)
SELECT title, n_events, rank FROM r WHERE rank <= 10
