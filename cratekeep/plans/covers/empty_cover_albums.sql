WITH blank AS (
    SELECT album_path, count(*) AS empty_images
    FROM album_entries
    WHERE is_image AND NOT is_hidden
    GROUP BY album_path
    HAVING bool_and(size_bytes IS NOT DISTINCT FROM 0)
), remedies AS (
    SELECT album_path, 'hidden' AS remedy, path, size_bytes AS preference
    FROM album_entries
    WHERE is_image AND is_hidden AND size_bytes > 0
    UNION ALL
    SELECT album_path, 'embedded', path, 0
    FROM catalog_tracks JOIN raw_tags USING (path)
    WHERE tagpicture = 1 AND octet_length(picture.data) > 0
)
SELECT album_path, empty_images, coalesce(remedy, 'none') AS remedy, path AS source_path
FROM blank LEFT JOIN remedies USING (album_path)
QUALIFY row_number() OVER (PARTITION BY album_path ORDER BY preference DESC, path) = 1
