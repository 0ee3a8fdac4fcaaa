-- Long-line occurrences holding an ASCII digit.
WITH pieces AS (
  SELECT string_split_regex(content, '\r\n|\r|\n') AS parts FROM text_files
), lines AS (
  SELECT generate_subscripts(parts, 1) AS i, unnest(parts) AS line, len(parts) AS n FROM pieces
), kept AS (SELECT line FROM lines WHERE NOT (i = n AND line = ''))
SELECT count(*) FILTER (WHERE strlen(line) > 10 AND regexp_matches(line, '[0-9]')) AS digit_lines
FROM kept
