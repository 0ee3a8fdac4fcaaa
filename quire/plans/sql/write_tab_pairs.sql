-- Word counts as unquoted word<TAB>count lines.
SELECT word || chr(9) || CAST(count AS VARCHAR) AS line
FROM (SELECT word, count(*) AS count
      FROM (SELECT unnest(regexp_extract_all(content, '[^ \t\n\r\f]+')) AS word FROM text_files)
      GROUP BY word)
