-- Files and bytes per UTC calendar month of last modification.
SELECT CAST(date_trunc('month', modification_time) AS DATE) AS month, count(*) AS files, sum(length) AS bytes
FROM (SELECT modification_time, length FROM article_files
      UNION ALL SELECT modification_time, length FROM text_files)
GROUP BY 1
