-- Manifest lines whose listed size differs from the length of the file they name.
WITH l AS (SELECT manifest, line_no, regexp_replace(line, '\r$', '') AS body FROM manifest_lines),
p AS (
  SELECT manifest, line_no,
    CASE WHEN regexp_full_match(regexp_extract(body, '^([^ \t]*)', 1), '[0-9]+')
         THEN TRY_CAST(regexp_extract(body, '^([^ \t]*)', 1) AS BIGINT) END AS size,
    replace(regexp_extract(body, '(?s)^[^ \t]*[ \t]+(.*)$', 1), 'nn-old.store.invalid', 'nn-new.store.invalid') AS path
  FROM l WHERE NOT regexp_full_match(body, '[ \t]*') AND regexp_matches(body, '[ \t]')),
s AS (SELECT path, length FROM article_files UNION ALL SELECT path, length FROM text_files)
SELECT p.manifest, p.line_no, p.path, p.size AS listed_size, s.length AS actual_size
FROM p JOIN s ON p.path = s.path
WHERE p.size IS NOT NULL AND p.size <> s.length
