WITH filed AS (
    SELECT album_path, folder_path,
           coalesce(nullif(tagalbumartist, ''), nullif(tagartist, '')) AS who, nullif(tagalbum, '') AS title
    FROM catalog_tracks JOIN catalog_albums USING (album_path)
), own AS (
    SELECT album_path, count(*) AS tracks, count(*) FILTER (who IS NULL OR title IS NULL) AS unfiled,
           count(DISTINCT (who, title)) FILTER (who IS NOT NULL AND title IS NOT NULL) AS player_albums
    FROM filed
    GROUP BY album_path
), others AS (
    SELECT mine.album_path, count(*) AS strangers
    FROM (SELECT DISTINCT * FROM filed) mine JOIN filed theirs USING (who, title)
    WHERE mine.folder_path <> theirs.folder_path
    GROUP BY ALL
)
SELECT own.*, coalesce(strangers, 0) AS foreign_tracks,
       CASE WHEN unfiled = tracks THEN 'lost'
            WHEN unfiled > 0 OR player_albums > 1 THEN 'split'
            WHEN strangers > 0 THEN 'merged'
            ELSE 'intact' END AS status
FROM own LEFT JOIN others USING (album_path)
