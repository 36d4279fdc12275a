-- Per movie over deduplicated events.
WITH d AS (SELECT * FROM rating_feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time) = 1)
SELECT movie_id, count(*) AS n_events, count(rating) AS n_rated, avg(rating) AS mean_rating,
       max(event_time) AS last_event_time FROM d GROUP BY movie_id
