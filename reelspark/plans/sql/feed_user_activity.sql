-- Per user over deduplicated events.
WITH d AS (SELECT * FROM rating_feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time) = 1)
SELECT user_id, count(*) AS n_events, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time FROM d GROUP BY user_id
