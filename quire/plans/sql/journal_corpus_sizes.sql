-- Files and bytes per name of the folder holding each file.
SELECT string_split(path, '/')[-2] AS journal_dir, count(*) AS files, sum(length) AS bytes
FROM (SELECT path, length FROM article_files UNION ALL SELECT path, length FROM text_files)
GROUP BY 1
