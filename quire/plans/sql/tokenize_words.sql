-- One row per token occurrence with its file, line number and position in the line.
WITH pieces AS (
  SELECT path, string_split_regex(content, '\r\n|\r|\n') AS parts FROM text_files
), lines AS (
  SELECT path, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line, len(parts) AS n FROM pieces
), tokens AS (
  SELECT path, line_no, regexp_extract_all(line, '[^ \t\n\r\f]+') AS words FROM lines
  WHERE NOT (line_no = n AND line = '')
)
SELECT path, CAST(line_no AS BIGINT) AS line_no, CAST(generate_subscripts(words, 1) AS INTEGER) AS token_no,
       unnest(words) AS word
FROM tokens
