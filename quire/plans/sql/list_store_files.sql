-- Every stored file as (size, path).
SELECT length AS size, path FROM article_files
UNION ALL
SELECT length AS size, path FROM text_files
