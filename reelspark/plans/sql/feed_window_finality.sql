-- Per event day: its close three days after its end, and events that arrived before and after.
WITH d AS (SELECT * FROM rating_feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time) = 1),
w AS (SELECT date_trunc('day', event_time) AS window_start, arrival_time FROM d)
SELECT window_start, window_start + INTERVAL 4 DAY AS final_at,
       (SELECT max(arrival_time) FROM rating_feed) >= window_start + INTERVAL 4 DAY AS is_final,
       count(*) FILTER (WHERE arrival_time < window_start + INTERVAL 4 DAY) AS n_events,
       count(*) FILTER (WHERE arrival_time >= window_start + INTERVAL 4 DAY) AS n_too_late
FROM w GROUP BY window_start
