-- Per rating drop file: lines, accepted, rejected, empty and repeated.
WITH l AS (SELECT line_id, source_file, line, regexp_replace(line, '\r$', '') AS t FROM rating_lines),
p AS (SELECT *, string_split(t, CASE WHEN contains(t, '::') THEN '::' ELSE chr(9) END) AS f FROM l),
v AS (SELECT *, trim(f[1], ' ' || chr(9)) AS a, trim(f[2], ' ' || chr(9)) AS b,
             trim(f[3], ' ' || chr(9)) AS c, trim(f[4], ' ' || chr(9)) AS d FROM p),
x AS (SELECT *, coalesce(len(f) = 4
             AND regexp_full_match(a, '[+-]?[0-9]+') AND TRY_CAST(a AS BIGINT) IS NOT NULL
             AND regexp_full_match(b, '[+-]?[0-9]+') AND TRY_CAST(b AS BIGINT) IS NOT NULL
             AND regexp_full_match(d, '[+-]?[0-9]+') AND TRY_CAST(d AS BIGINT) IS NOT NULL
             AND regexp_full_match(c, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
             AND TRY_CAST(c AS DOUBLE) BETWEEN 0.5 AND 5 AND TRY_CAST(c AS DOUBLE) * 2 = floor(TRY_CAST(c AS DOUBLE) * 2), false) AS ok FROM v)
SELECT source_file, count(*) AS n_lines, count(*) FILTER (WHERE ok) AS n_accepted,
       count(*) FILTER (WHERE NOT ok) AS n_rejected, count(*) FILTER (WHERE t = '') AS n_empty,
       count(*) - count(DISTINCT line) AS n_repeated
FROM x GROUP BY source_file
