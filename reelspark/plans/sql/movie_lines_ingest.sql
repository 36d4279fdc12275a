-- Split catalogue lines at the first two '::' (rest stays in genres); ids are trimmed digits.
WITH l AS (SELECT line_id, source_file, regexp_replace(line, '\r$', '') AS t FROM movie_lines),
p AS (SELECT line_id, source_file, t, strpos(t, '::') AS i1 FROM l),
q AS (SELECT *, CASE WHEN i1 > 0 THEN strpos(substr(t, i1 + 2), '::') ELSE 0 END AS i2 FROM p),
f AS (SELECT line_id, source_file,
             CASE WHEN i1 > 0 THEN substr(t, 1, i1 - 1) ELSE t END AS a,
             CASE WHEN i1 = 0 THEN '' WHEN i2 > 0 THEN substr(t, i1 + 2, i2 - 1) ELSE substr(t, i1 + 2) END AS title,
             CASE WHEN i1 > 0 AND i2 > 0 THEN substr(t, i1 + 2 + i2 + 1) ELSE '' END AS genres FROM q),
m AS (SELECT *, CASE WHEN regexp_full_match(trim(a, ' ' || chr(9)), '[0-9]+')
                     THEN TRY_CAST(trim(a, ' ' || chr(9)) AS BIGINT) END AS movie_id FROM f)
SELECT line_id, source_file, movie_id, title, genres, movie_id IS NOT NULL AS accepted FROM m
