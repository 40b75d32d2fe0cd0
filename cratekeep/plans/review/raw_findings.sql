-- The albums that break each rule needing a decision, before any exception is considered.
SELECT 'artist_untagged' AS rule, album_path, artist, album FROM catalog_tracks
WHERE tagalbumartist IS NULL AND tagartist <> artist
UNION
SELECT 'artist_both', album_path, artist, album FROM catalog_tracks
WHERE tagartist <> artist AND tagalbumartist <> artist
UNION
SELECT 'artist_either', album_path, artist, album FROM catalog_tracks
WHERE tagartist <> artist OR tagalbumartist <> artist
UNION
SELECT 'album_name', album_path, artist, album FROM catalog_tracks
WHERE tagalbum <> album
UNION
SELECT 'mixed_discs', album_path, artist, album FROM catalog_tracks
GROUP BY album_path, artist, album
HAVING count(DISTINCT [discnum]) > 1
