-- Distinct lines longer than 10 UTF-8 bytes with their counts, ranked by the line's bytes.
WITH pieces AS (
  SELECT string_split_regex(content, '\r\n|\r|\n') AS parts FROM text_files
), lines AS (
  SELECT generate_subscripts(parts, 1) AS i, unnest(parts) AS line, len(parts) AS n FROM pieces
), counted AS (
  SELECT line, count(*) AS count FROM lines
  WHERE NOT (i = n AND line = '') AND strlen(line) > 10 GROUP BY line
)
SELECT row_number() OVER (ORDER BY line) AS position, line, count FROM counted
