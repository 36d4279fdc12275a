-- Per UTC day of event time over deduplicated events.
WITH d AS (SELECT * FROM rating_feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time) = 1)
SELECT time_bucket(INTERVAL 1 DAY, event_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       count(*) AS n_events, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM d GROUP BY 1
