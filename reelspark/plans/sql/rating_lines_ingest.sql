-- Parse rating lines: four fields split on '::' (tabs when absent), trimmed, typed and range-checked.
WITH l AS (SELECT line_id, source_file, regexp_replace(line, '\r$', '') AS t FROM rating_lines),
p AS (SELECT line_id, source_file,
             string_split(t, CASE WHEN contains(t, '::') THEN '::' ELSE chr(9) END) AS f FROM l),
v AS (SELECT line_id, source_file, len(f) AS k,
             trim(f[1], ' ' || chr(9)) AS a, trim(f[2], ' ' || chr(9)) AS b,
             trim(f[3], ' ' || chr(9)) AS c, trim(f[4], ' ' || chr(9)) AS d FROM p),
x AS (SELECT line_id, source_file, k,
             CASE WHEN regexp_full_match(a, '[+-]?[0-9]+') THEN TRY_CAST(a AS BIGINT) END AS user_id,
             CASE WHEN regexp_full_match(b, '[+-]?[0-9]+') THEN TRY_CAST(b AS BIGINT) END AS movie_id,
             CASE WHEN regexp_full_match(c, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(c AS DOUBLE) END AS rating,
             CASE WHEN regexp_full_match(d, '[+-]?[0-9]+') THEN TRY_CAST(d AS BIGINT) END AS rated_at FROM v),
y AS (SELECT *, coalesce(k = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
                 AND rating >= 0.5 AND rating <= 5 AND rating * 2 = floor(rating * 2), false) AS accepted FROM x)
SELECT line_id, source_file,
       CASE WHEN accepted THEN user_id END AS user_id, CASE WHEN accepted THEN movie_id END AS movie_id,
       CASE WHEN accepted THEN rating END AS rating, CASE WHEN accepted THEN rated_at END AS rated_at, accepted
FROM y
