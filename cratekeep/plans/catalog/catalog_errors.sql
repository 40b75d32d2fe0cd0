SELECT album_path, artist, album,
       count(*) FILTER (t.path IS NULL OR t.error IS NOT NULL) AS errors,
       count(*) AS tracks
FROM album_entries e LEFT JOIN raw_tags t ON t.path = e.path
WHERE is_audio
GROUP BY album_path, artist, album
HAVING errors > 0
