-- Release against catalogue: new, missing, changed (exact, null-safe) or same.
WITH l AS (SELECT line_id, regexp_replace(line, '\r$', '') AS t FROM movie_lines),
p AS (SELECT line_id, t, strpos(t, '::') AS i1 FROM l),
q AS (SELECT *, CASE WHEN i1 > 0 THEN strpos(substr(t, i1 + 2), '::') ELSE 0 END AS i2 FROM p),
f AS (SELECT line_id,
             CASE WHEN i1 > 0 THEN substr(t, 1, i1 - 1) ELSE t END AS a,
             CASE WHEN i1 = 0 THEN '' WHEN i2 > 0 THEN substr(t, i1 + 2, i2 - 1) ELSE substr(t, i1 + 2) END AS title,
             CASE WHEN i1 > 0 AND i2 > 0 THEN substr(t, i1 + 2 + i2 + 1) ELSE '' END AS genres FROM q),
m AS (SELECT *, CASE WHEN regexp_full_match(trim(a, ' ' || chr(9)), '[0-9]+')
                     THEN TRY_CAST(trim(a, ' ' || chr(9)) AS BIGINT) END AS movie_id FROM f),
rel AS (SELECT movie_id, arg_max(title, line_id) AS title, arg_max(genres, line_id) AS genres
        FROM m WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT coalesce(c.movie_id, rel.movie_id) AS movie_id,
       CASE WHEN c.movie_id IS NULL THEN 'new' WHEN rel.movie_id IS NULL THEN 'missing'
            WHEN c.title IS DISTINCT FROM rel.title OR c.genres IS DISTINCT FROM rel.genres THEN 'changed'
            ELSE 'same' END AS status,
       coalesce(c.movie_id IS NOT NULL AND rel.movie_id IS NOT NULL AND c.title IS DISTINCT FROM rel.title, false) AS title_changed,
       coalesce(c.movie_id IS NOT NULL AND rel.movie_id IS NOT NULL AND c.genres IS DISTINCT FROM rel.genres, false) AS genres_changed
FROM movies c FULL OUTER JOIN rel ON c.movie_id = rel.movie_id
