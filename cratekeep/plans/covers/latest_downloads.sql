-- The latest download of each image address.
SELECT url, content
FROM cover_blobs
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1
