-- Frequency of every rating value (rows with a real user) and its share.
WITH f AS (SELECT rating, count(*) FILTER (WHERE user_id <> 0) AS n_given FROM ratings GROUP BY rating)
SELECT rating, n_given, n_given / sum(n_given) OVER () AS share FROM f
