-- Occurrences of each token (runs of characters other than space, tab, LF, CR, form feed).
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(content, '[^ \t\n\r\f]+')) AS word FROM text_files)
GROUP BY word
