-- Each event once: the delivery with the earliest arrival time.
WITH d AS (SELECT * FROM rating_feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time) = 1)
SELECT event_id, user_id, movie_id, rating, event_time, arrival_time FROM d
