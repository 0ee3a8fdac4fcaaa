-- Envelope key and the five record fields; a null value gives null fields.
SELECT key, value.filePath AS filePath, value.articleTitle AS articleTitle,
       value.articlePublisherId AS articlePublisherId, value.articleIssnPPub AS articleIssnPPub,
       value.articleDateAccepted AS articleDateAccepted
FROM article_records
