-- Word counts ranked by the word's bytes (DuckDB compares VARCHAR bytewise).
SELECT row_number() OVER (ORDER BY word) AS position, word, count
FROM (SELECT word, count(*) AS count
      FROM (SELECT unnest(regexp_extract_all(content, '[^ \t\n\r\f]+')) AS word FROM text_files)
      GROUP BY word)
