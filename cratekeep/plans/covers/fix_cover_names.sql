WITH only_images AS (
    SELECT album_path, path,
           CASE WHEN stem NOT IN ('cover', 'folder', 'front') THEN album_path || '/folder' || suffix END AS new_path
    FROM album_entries JOIN catalog_album_contents USING (album_path)
    WHERE is_image AND NOT is_hidden AND images = 1
)
SELECT album_path, path,
       CASE WHEN new_path IS NULL THEN 'fine'
            WHEN new_path IN (SELECT path FROM library_files) THEN 'collision'
            ELSE 'renamed' END AS status,
       new_path
FROM only_images
