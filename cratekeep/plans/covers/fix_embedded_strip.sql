SELECT path, album_path, 'stripped' AS status, coalesce(octet_length(picture.data), 0) AS freed_bytes
FROM catalog_tracks JOIN catalog_album_contents USING (album_path) JOIN raw_tags USING (path)
WHERE tagpicture = 1 AND images > 0
