-- Parsed manifest lines with a size, ranked by size, path bytes, manifest and line number.
WITH l AS (SELECT manifest, line_no, regexp_replace(line, '\r$', '') AS body FROM manifest_lines),
p AS (
  SELECT manifest, line_no,
    CASE WHEN regexp_full_match(regexp_extract(body, '^([^ \t]*)', 1), '[0-9]+')
         THEN TRY_CAST(regexp_extract(body, '^([^ \t]*)', 1) AS BIGINT) END AS size,
    CASE WHEN regexp_matches(body, '[ \t]') THEN regexp_extract(body, '(?s)^[^ \t]*[ \t]+(.*)$', 1) END AS path
  FROM l WHERE NOT regexp_full_match(body, '[ \t]*'))
SELECT row_number() OVER (ORDER BY size, path, manifest, line_no) AS position, manifest, line_no, size, path
FROM p WHERE size IS NOT NULL
