SELECT path, if(action = 'set_artist', 'artist', 'albumartist') AS tag_key, album_path,
       if(action = 'set_artist', tagartist, tagalbumartist) AS old_value, artist AS new_value, max(seq) AS seq
FROM accepted_decisions JOIN catalog_tracks USING (album_path)
WHERE rule = 'artist_untagged' AND action IN ('set_artist', 'set_album_artist')
  AND old_value IS DISTINCT FROM new_value
GROUP BY ALL
