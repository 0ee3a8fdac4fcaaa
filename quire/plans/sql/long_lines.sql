-- Line occurrences longer than 10 UTF-8 bytes, with their file and line number.
WITH pieces AS (
  SELECT path, string_split_regex(content, '\r\n|\r|\n') AS parts FROM text_files
), lines AS (
  SELECT path, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line, len(parts) AS n FROM pieces
)
SELECT path, CAST(line_no AS BIGINT) AS line_no, line FROM lines
WHERE NOT (line_no = n AND line = '') AND strlen(line) > 10
