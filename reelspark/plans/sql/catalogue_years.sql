-- Release year (first (YYYY)) and number of (YYYY) matches per movie.
SELECT movie_id,
       TRY_CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS year,
       CAST(coalesce(len(regexp_extract_all(title, '\([0-9]{4}\)')), 0) AS INTEGER) AS n_years
FROM movies
