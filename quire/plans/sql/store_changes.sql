SELECT * FROM (
    SELECT coalesce(e.path, a.path) AS path,
           CASE WHEN e.path IS NULL THEN 'added' WHEN a.path IS NULL THEN 'removed'
                WHEN e.length <> a.length OR e.modification_time <> a.modification_time THEN 'modified' END AS change,
           e.length AS earlier_length, a.length AS length
    FROM earlier_files e FULL JOIN article_files a ON e.path = a.path)
WHERE change IS NOT NULL
