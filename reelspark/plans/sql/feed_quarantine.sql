-- Deduplicated events failing validation, first failing reason.
WITH d AS (SELECT * FROM rating_feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time) = 1),
r AS (SELECT event_id, CASE WHEN rating IS NULL THEN 'null_rating'
                            WHEN NOT (rating >= 0.5 AND rating <= 5 AND rating * 2 = floor(rating * 2)) THEN 'rating_out_of_range'
                            WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie' END AS reason FROM d)
SELECT event_id, reason FROM r WHERE reason IS NOT NULL
