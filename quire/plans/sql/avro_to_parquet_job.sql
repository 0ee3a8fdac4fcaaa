-- Non-null record values as flat rows.
SELECT value.filePath AS filePath, value.articleTitle AS articleTitle,
       value.articlePublisherId AS articlePublisherId, value.articleIssnPPub AS articleIssnPPub,
       value.articleDateAccepted AS articleDateAccepted
FROM article_records WHERE value IS NOT NULL
