SELECT album_path, artist, album, count(*) AS tracks, count(discnum) AS tagged_tracks,
       count(DISTINCT [discnum]) AS disc_values
FROM catalog_tracks t
WHERE NOT EXISTS (
    SELECT 1 FROM catalog_exceptions e WHERE e.type = 'Temp MultiDisc' AND e.artist = t.artist AND e.album = t.album)
GROUP BY ALL
HAVING tagged_tracks > 0
