SELECT album_path, artist, album, tagalbum, count(*) AS tracks
FROM finding_tracks
WHERE rule = 'album_name' AND tagalbum <> album
GROUP BY album_path, artist, album, tagalbum
