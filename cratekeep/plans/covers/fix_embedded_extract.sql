WITH sources AS (
    SELECT album_path, min(path) AS source_path
    FROM catalog_tracks JOIN catalog_album_contents USING (album_path)
    WHERE tagpicture = 1 AND images IS NULL
    GROUP BY album_path
), pictures AS (
    SELECT path AS source_path, picture.data AS data, regexp_extract(picture.mime, '[^/]*$') AS subtype
    FROM raw_tags
    WHERE picture.mime <> '' AND octet_length(picture.data) > 0
), planned AS (
    SELECT *, album_path || '/folder.' || if(subtype = 'jpeg', 'jpg', subtype) AS new_path
    FROM sources LEFT JOIN pictures USING (source_path)
)
SELECT album_path, source_path,
       CASE WHEN data IS NULL THEN 'failed'
            WHEN new_path IN (SELECT path FROM library_files) THEN 'collision'
            ELSE 'created' END AS status,
       new_path, octet_length(data) AS content_bytes, sha256(data) AS content_sha256
FROM planned
