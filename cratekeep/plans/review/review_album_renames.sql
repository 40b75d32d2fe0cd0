WITH least_tags AS (
    SELECT album_path, min(tagalbum) AS tagalbum FROM worklist_album_tags GROUP BY album_path
), planned AS (
    SELECT folder_path AS path, seq, coalesce(value, tagalbum) AS new_title,
           CASE WHEN new_title <> '' AND new_title NOT LIKE '%/%'
                THEN artist_path || '/' || new_title || ' (' || f.year || ') [' || f.format || ']' || tail
           END AS new_path
    FROM accepted_decisions
    JOIN least_tags USING (album_path)
    JOIN catalog_albums USING (album_path)
    JOIN album_folders f USING (folder_path)
    WHERE action = 'rename_album'
    QUALIFY seq = max(seq) OVER (PARTITION BY folder_path)
)
SELECT *,
       CASE WHEN new_path IS NULL THEN 'invalid'
            WHEN new_path = path THEN 'unchanged'
            WHEN new_path IN (SELECT path FROM library_files) OR count(*) OVER (PARTITION BY new_path) > 1
                THEN 'collision'
            ELSE 'renamed' END AS status
FROM planned
