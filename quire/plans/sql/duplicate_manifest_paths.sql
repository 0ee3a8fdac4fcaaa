-- Relocated paths listed on two or more lines.
WITH l AS (SELECT manifest, regexp_replace(line, '\r$', '') AS body FROM manifest_lines),
p AS (SELECT manifest, replace(regexp_extract(body, '(?s)^[^ \t]*[ \t]+(.*)$', 1), 'nn-old.store.invalid', 'nn-new.store.invalid') AS path
      FROM l WHERE NOT regexp_full_match(body, '[ \t]*') AND regexp_matches(body, '[ \t]'))
SELECT path, count(*) AS lines, count(DISTINCT manifest) AS manifests FROM p GROUP BY path HAVING count(*) >= 2
