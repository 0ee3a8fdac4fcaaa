-- Relocated manifest paths that name no stored file.
WITH l AS (SELECT regexp_replace(line, '\r$', '') AS body FROM manifest_lines),
p AS (SELECT replace(regexp_extract(body, '(?s)^[^ \t]*[ \t]+(.*)$', 1), 'nn-old.store.invalid', 'nn-new.store.invalid') AS path
      FROM l WHERE NOT regexp_full_match(body, '[ \t]*') AND regexp_matches(body, '[ \t]'))
SELECT path, count(*) AS lines FROM p
WHERE path NOT IN (SELECT path FROM article_files UNION ALL SELECT path FROM text_files)
GROUP BY path
