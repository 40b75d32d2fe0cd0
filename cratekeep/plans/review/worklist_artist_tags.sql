SELECT album_path, artist, album, tagartist, tagalbumartist, count(*) AS tracks,
       album_path IN (SELECT album_path FROM open_findings WHERE rule = 'artist_both') AS both_differ,
       count(DISTINCT [tagartist]) OVER (PARTITION BY album_path) AS artist_values,
       count(DISTINCT [tagalbumartist]) OVER (PARTITION BY album_path) AS album_artist_values
FROM finding_tracks
WHERE rule = 'artist_either'
GROUP BY album_path, artist, album, tagartist, tagalbumartist
