WITH ranked AS (
    SELECT path, album_path, stem, suffix, is_hidden, images IS NOT NULL AS has_cover,
           album_path || '/folder' || suffix IN (SELECT path FROM library_files WHERE is_dir) AS blocked,
           row_number() OVER (PARTITION BY album_path ORDER BY size_bytes DESC NULLS LAST, path) AS size_rank
    FROM album_entries JOIN catalog_album_contents USING (album_path)
    WHERE is_image AND hidden > 0
)
SELECT path, album_path, has_cover, size_rank,
       CASE WHEN size_rank > 1 THEN 'deleted'
            WHEN lower(stem) IN ('cover', 'folder', 'front') THEN 'kept'
            WHEN blocked THEN 'blocked'
            ELSE 'renamed' END AS status,
       CASE WHEN status = 'renamed' THEN album_path || '/folder' || suffix END AS new_path,
       is_hidden AND size_rank = 1 AS unhide
FROM ranked
