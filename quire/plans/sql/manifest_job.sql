-- Every stored file ranked by size, then path bytes.
SELECT row_number() OVER (ORDER BY size, path) AS position, size, path
FROM (SELECT length AS size, path FROM article_files UNION ALL SELECT length AS size, path FROM text_files)
