-- Parsed manifest paths with the retired host replaced literally.
WITH l AS (SELECT manifest, line_no, regexp_replace(line, '\r$', '') AS line FROM manifest_lines)
SELECT manifest, line_no,
       CASE WHEN regexp_full_match(regexp_extract(line, '^([^ \t]*)', 1), '[0-9]+')
            THEN TRY_CAST(regexp_extract(line, '^([^ \t]*)', 1) AS BIGINT) END AS size,
       replace(regexp_extract(line, '(?s)^[^ \t]*[ \t]+(.*)$', 1), 'nn-old.store.invalid', 'nn-new.store.invalid') AS path
FROM l WHERE NOT regexp_full_match(line, '[ \t]*') AND regexp_matches(line, '[ \t]')
