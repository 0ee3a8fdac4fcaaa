-- Occurrences of each token and the number of distinct files holding it.
SELECT word, count(*) AS count, count(DISTINCT path) AS files
FROM (SELECT path, unnest(regexp_extract_all(content, '[^ \t\n\r\f]+')) AS word FROM text_files)
GROUP BY word
