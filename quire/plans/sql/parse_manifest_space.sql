-- Either dialect: split once at the first run of spaces or tabs; blank lines give no row.
WITH l AS (SELECT manifest, line_no, regexp_replace(line, '\r$', '') AS line FROM manifest_lines)
SELECT manifest, line_no,
       CASE WHEN regexp_full_match(regexp_extract(line, '^([^ \t]*)', 1), '[0-9]+')
            THEN TRY_CAST(regexp_extract(line, '^([^ \t]*)', 1) AS BIGINT) END AS size,
       CASE WHEN regexp_matches(line, '[ \t]') THEN regexp_extract(line, '(?s)^[^ \t]*[ \t]+(.*)$', 1) END AS path
FROM l WHERE NOT regexp_full_match(line, '[ \t]*')
