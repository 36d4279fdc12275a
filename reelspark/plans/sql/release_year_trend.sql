-- Unweighted least-squares line through the yearly mean ratings.
WITH j AS (SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title, m.genres FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id),
y AS (SELECT TRY_CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS year,
             count(*) FILTER (WHERE user_id <> 0) AS total, avg(rating) AS mean_rating
      FROM j GROUP BY 1),
p AS (SELECT * FROM y WHERE year IS NOT NULL AND mean_rating IS NOT NULL)
SELECT count(*) AS n_years,
       CASE WHEN count(DISTINCT year) >= 2 THEN regr_slope(mean_rating, year) END AS slope,
       CASE WHEN count(DISTINCT year) >= 2 THEN regr_intercept(mean_rating, year) END AS intercept,
       log10(min(total) FILTER (WHERE total > 0)) AS min_log10_total,
       log10(max(total) FILTER (WHERE total > 0)) AS max_log10_total
FROM p
