-- Tab dialect: split at the first tab; lines without a tab give no row.
WITH l AS (SELECT manifest, line_no, regexp_replace(line, '\r$', '') AS line FROM manifest_lines)
SELECT manifest, line_no,
       CASE WHEN regexp_full_match(split_part(line, chr(9), 1), '[0-9]+')
            THEN TRY_CAST(split_part(line, chr(9), 1) AS BIGINT) END AS size,
       substr(line, strpos(line, chr(9)) + 1) AS path
FROM l WHERE strpos(line, chr(9)) > 0
