-- Paths held by two or more records, with the number of distinct field tuples.
SELECT value.filePath AS filePath, count(*) AS records,
       count(DISTINCT (value.articleTitle, value.articlePublisherId, value.articleIssnPPub, value.articleDateAccepted)) AS versions
FROM article_records
WHERE value IS NOT NULL AND value.filePath IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
