-- XML files that no relocated manifest path names.
WITH l AS (SELECT regexp_replace(line, '\r$', '') AS body FROM manifest_lines),
p AS (SELECT replace(regexp_extract(body, '(?s)^[^ \t]*[ \t]+(.*)$', 1), 'nn-old.store.invalid', 'nn-new.store.invalid') AS path
      FROM l WHERE NOT regexp_full_match(body, '[ \t]*') AND regexp_matches(body, '[ \t]'))
SELECT path, length AS size FROM article_files a
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.path = a.path)
