WITH contents AS (
    SELECT album_path,
           nullif(count(*) FILTER (is_audio), 0) AS tracks,
           nullif(count(*) FILTER (is_image AND NOT is_hidden), 0) AS images,
           nullif(count(*) FILTER (is_image AND is_hidden), 0) AS hidden,
           string_agg(name, ',' ORDER BY path) FILTER (is_dir) AS subfolders,
           string_agg(suffix, ',' ORDER BY path)
               FILTER (NOT (is_dir OR is_audio OR is_image) AND suffix <> '') AS other
    FROM album_entries
    GROUP BY album_path
), sizes AS (
    SELECT album_path, round(sum(filesize), 2) AS size FROM catalog_tracks GROUP BY album_path
)
SELECT album_path, tracks, images, hidden, subfolders, other, size
FROM catalog_albums LEFT JOIN contents USING (album_path) LEFT JOIN sizes USING (album_path)
