-- Manifest lines per manifest and host (text between the first '://' and the next '/').
WITH l AS (SELECT manifest, regexp_replace(line, '\r$', '') AS body FROM manifest_lines),
p AS (SELECT manifest, regexp_extract(body, '(?s)^[^ \t]*[ \t]+(.*)$', 1) AS path
      FROM l WHERE NOT regexp_full_match(body, '[ \t]*') AND regexp_matches(body, '[ \t]'))
SELECT manifest,
       CASE WHEN strpos(path, '://') > 0 THEN split_part(substr(path, strpos(path, '://') + 3), '/', 1) END AS host,
       count(*) AS lines
FROM p GROUP BY 1, 2
