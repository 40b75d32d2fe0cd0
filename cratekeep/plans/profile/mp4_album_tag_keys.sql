WITH albums AS (
    SELECT album_path, artist, album,
           count(*) FILTER (ext = '.m4a') AS m4a_tracks, count(*) FILTER (ext <> '.m4a') AS other_tracks
    FROM catalog_tracks
    WHERE tagcomment IS NULL
    GROUP BY album_path, artist, album
)
SELECT albums.*, count(DISTINCT raw_key) AS key_count,
       coalesce(string_agg(DISTINCT raw_key, '|' ORDER BY raw_key), '') AS raw_keys
FROM albums LEFT JOIN mp4_keys USING (album_path)
GROUP BY ALL
