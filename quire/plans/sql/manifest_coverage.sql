-- Per manifest: all lines, accepted lines, accepted lines naming no stored file, stale sizes.
WITH l AS (SELECT manifest, line_no, regexp_replace(line, '\r$', '') AS body FROM manifest_lines),
p AS (
  SELECT manifest, line_no,
    CASE WHEN regexp_full_match(regexp_extract(body, '^([^ \t]*)', 1), '[0-9]+')
         THEN TRY_CAST(regexp_extract(body, '^([^ \t]*)', 1) AS BIGINT) END AS size,
    CASE WHEN regexp_matches(body, '[ \t]') THEN regexp_extract(body, '(?s)^[^ \t]*[ \t]+(.*)$', 1) END AS path
  FROM l WHERE NOT regexp_full_match(body, '[ \t]*')),
a AS (SELECT manifest, size, replace(path, 'nn-old.store.invalid', 'nn-new.store.invalid') AS path
      FROM p WHERE size IS NOT NULL AND path IS NOT NULL AND path <> ''),
s AS (SELECT path, length FROM article_files UNION ALL SELECT path, length FROM text_files),
m AS (SELECT a.manifest, a.size, s.length FROM a LEFT JOIN s ON a.path = s.path),
c AS (SELECT manifest, count(*) AS accepted, count(*) FILTER (WHERE length IS NULL) AS missing,
             count(*) FILTER (WHERE length <> size) AS stale FROM m GROUP BY manifest),
t AS (SELECT manifest, count(*) AS lines FROM manifest_lines GROUP BY manifest)
SELECT t.manifest, t.lines, coalesce(c.accepted, 0) AS accepted, coalesce(c.missing, 0) AS missing,
       coalesce(c.stale, 0) AS stale
FROM t LEFT JOIN c ON t.manifest = c.manifest
