-- Per UTC arrival day: events, events over an hour late, worst delay.
WITH d AS (SELECT * FROM rating_feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time) = 1)
SELECT CAST(timezone('UTC', arrival_time) AS DATE) AS arrival_day, count(*) AS n_events,
       count(*) FILTER (WHERE epoch(arrival_time) - epoch(event_time) > 3600) AS n_late,
       CAST(max(epoch(arrival_time) - epoch(event_time)) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY 1
