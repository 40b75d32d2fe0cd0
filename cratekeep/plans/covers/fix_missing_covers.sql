WITH addressed AS (
    SELECT album_path, album,
           CASE WHEN json_type(answer, '$.album.image[2]."#text"') = 'VARCHAR'
                THEN nullif(json_extract_string(answer, '$.album.image[2]."#text"'), '') END AS image_url
    FROM catalog_albums
    JOIN catalog_album_contents USING (album_path)
    LEFT JOIN latest_answers USING (artist, album)
    WHERE images IS NULL
)
SELECT album_path,
       CASE WHEN content IS NULL THEN 'missing'
            WHEN album_path || '/folder.webp' IN (SELECT path FROM library_files) THEN 'collision'
            ELSE 'created' END AS status,
       image_url,
       CASE WHEN content IS NOT NULL THEN album_path || '/folder.webp' END AS new_path,
       sha256(content) AS content_sha256,
       CASE WHEN content IS NULL THEN replace(url_encode(album), '%2F', '/') END AS search_term
FROM addressed LEFT JOIN latest_downloads ON url = image_url AND octet_length(content) > 0
