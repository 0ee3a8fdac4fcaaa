-- Lines a relocation skips or rejects, with the first reason that applies.
WITH l AS (SELECT manifest, line_no, line, regexp_replace(line, '\r$', '') AS body FROM manifest_lines),
r AS (
  SELECT manifest, line_no, line,
    CASE WHEN regexp_full_match(body, '[ \t]*') THEN 'blank'
         WHEN NOT regexp_matches(body, '[ \t]') THEN 'no_separator'
         WHEN NOT regexp_full_match(regexp_extract(body, '^([^ \t]*)', 1), '[0-9]+')
              OR TRY_CAST(regexp_extract(body, '^([^ \t]*)', 1) AS BIGINT) IS NULL THEN 'bad_size'
         WHEN regexp_extract(body, '(?s)^[^ \t]*[ \t]+(.*)$', 1) = '' THEN 'empty_path'
    END AS reason
  FROM l)
SELECT * FROM r WHERE reason IS NOT NULL
