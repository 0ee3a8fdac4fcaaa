-- Per record field: all rows, rows with a null value or field, rows holding '' or 0.
SELECT 'filePath' AS field, count(*) AS records,
       count(*) FILTER (WHERE value IS NULL OR value.filePath IS NULL) AS nulls,
       count(*) FILTER (WHERE value.filePath = '') AS empties FROM article_records
UNION ALL
SELECT 'articleTitle', count(*), count(*) FILTER (WHERE value IS NULL OR value.articleTitle IS NULL),
       count(*) FILTER (WHERE value.articleTitle = '') FROM article_records
UNION ALL
SELECT 'articlePublisherId', count(*), count(*) FILTER (WHERE value IS NULL OR value.articlePublisherId IS NULL),
       count(*) FILTER (WHERE value.articlePublisherId = 0) FROM article_records
UNION ALL
SELECT 'articleIssnPPub', count(*), count(*) FILTER (WHERE value IS NULL OR value.articleIssnPPub IS NULL),
       count(*) FILTER (WHERE value.articleIssnPPub = '') FROM article_records
UNION ALL
SELECT 'articleDateAccepted', count(*), count(*) FILTER (WHERE value IS NULL OR value.articleDateAccepted IS NULL),
       count(*) FILTER (WHERE value.articleDateAccepted = 0) FROM article_records
