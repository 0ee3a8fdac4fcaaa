-- Accepted manifest lines with a valid size and a path, host rewritten.
WITH l AS (SELECT manifest, line_no, regexp_replace(line, '\r$', '') AS body FROM manifest_lines),
p AS (
  SELECT manifest, line_no,
    CASE WHEN regexp_full_match(regexp_extract(body, '^([^ \t]*)', 1), '[0-9]+')
         THEN TRY_CAST(regexp_extract(body, '^([^ \t]*)', 1) AS BIGINT) END AS size,
    CASE WHEN regexp_matches(body, '[ \t]') THEN regexp_extract(body, '(?s)^[^ \t]*[ \t]+(.*)$', 1) END AS path
  FROM l WHERE NOT regexp_full_match(body, '[ \t]*'))
SELECT manifest, line_no, size, replace(path, 'nn-old.store.invalid', 'nn-new.store.invalid') AS path
FROM p WHERE size IS NOT NULL AND path IS NOT NULL AND path <> ''
