-- Contents stored at two or more paths, by SHA-256 of the bytes.
SELECT sha256(content) AS content_sha256, count(*) AS files, sum(length) AS bytes, min(path) AS first_path
FROM article_files GROUP BY 1 HAVING count(*) >= 2
