-- Ratings plus accepted new lines; per (user, movie) the latest rated_at wins
-- (null oldest), ties to new rows, larger line id, larger rating, non-null rating.
WITH l AS (SELECT line_id, regexp_replace(line, '\r$', '') AS t FROM rating_lines),
p AS (SELECT line_id, string_split(t, CASE WHEN contains(t, '::') THEN '::' ELSE chr(9) END) AS f FROM l),
v AS (SELECT line_id, len(f) AS k, trim(f[1], ' ' || chr(9)) AS a, trim(f[2], ' ' || chr(9)) AS b,
             trim(f[3], ' ' || chr(9)) AS c, trim(f[4], ' ' || chr(9)) AS d FROM p),
x AS (SELECT line_id, k,
             CASE WHEN regexp_full_match(a, '[+-]?[0-9]+') THEN TRY_CAST(a AS BIGINT) END AS user_id,
             CASE WHEN regexp_full_match(b, '[+-]?[0-9]+') THEN TRY_CAST(b AS BIGINT) END AS movie_id,
             CASE WHEN regexp_full_match(c, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(c AS DOUBLE) END AS rating,
             CASE WHEN regexp_full_match(d, '[+-]?[0-9]+') THEN TRY_CAST(d AS BIGINT) END AS rated_at FROM v),
new AS (SELECT user_id, movie_id, rating, rated_at, 1 AS is_new, line_id AS seq FROM x
        WHERE k = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
          AND rating >= 0.5 AND rating <= 5 AND rating * 2 = floor(rating * 2)),
cand AS (SELECT user_id, movie_id, rating, rated_at, 0 AS is_new, NULL::BIGINT AS seq FROM ratings
         UNION ALL SELECT * FROM new),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
             ORDER BY rated_at DESC NULLS LAST, is_new DESC, seq DESC NULLS LAST, rating DESC NULLS LAST) AS rn FROM cand)
SELECT user_id, movie_id, rating, rated_at FROM ranked WHERE rn = 1
