WITH effects (action, tag_key) AS (
    VALUES ('set_artist', 'artist'), ('set_both', 'artist'), ('set_both', 'albumartist'),
           ('set_album_artist', 'albumartist'), ('drop_album_artist', 'albumartist')
)
SELECT path, tag_key, album_path,
       if(tag_key = 'artist', tagartist, tagalbumartist) AS old_value,
       if(action = 'drop_album_artist', NULL, artist) AS new_value,
       seq
FROM accepted_decisions JOIN effects USING (action) JOIN catalog_tracks USING (album_path)
WHERE rule IN ('artist_both', 'artist_either')
QUALIFY seq = max(seq) OVER (PARTITION BY path, tag_key) AND old_value IS DISTINCT FROM new_value
