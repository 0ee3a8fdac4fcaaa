-- Legacy rows in record schema order; publisher ids outside 32 bits become null.
SELECT filePath, articleTitle, TRY_CAST(articlePublisherId AS INTEGER) AS articlePublisherId,
       articleIssnPPub, articleDateAccepted
FROM legacy_records
