SELECT path, album_path, tagalbum AS old_value, album AS new_value, max(seq) AS seq
FROM accepted_decisions JOIN catalog_tracks USING (album_path)
WHERE action = 'set_album' AND tagalbum IS DISTINCT FROM album
GROUP BY ALL
