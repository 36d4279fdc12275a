-- Ratings plus valid feed events; latest rated_at per (user, movie), ties to feed rows,
-- larger event id, larger rating, non-null rating.
WITH d AS (SELECT * FROM rating_feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time) = 1),
f AS (SELECT user_id, movie_id, rating, CAST(epoch(event_time) AS BIGINT) AS rated_at, 1 AS is_new, event_id AS seq
      FROM d WHERE rating >= 0.5 AND rating <= 5 AND rating * 2 = floor(rating * 2)),
c AS (SELECT user_id, movie_id, rating, rated_at, 0 AS is_new, NULL::BIGINT AS seq FROM ratings UNION ALL SELECT * FROM f),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
        ORDER BY rated_at DESC NULLS LAST, is_new DESC, seq DESC NULLS LAST, rating DESC NULLS LAST) AS rn FROM c)
SELECT user_id, movie_id, rating, rated_at FROM r WHERE rn = 1
