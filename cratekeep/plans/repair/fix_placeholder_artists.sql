SELECT path, album_path, tagalbumartist AS old_value, artist AS new_value,
       if(tagalbumartist = artist, 'fine', 'fixed') AS status
FROM catalog_tracks
WHERE tagalbumartist IN ('Various Artists', 'Various', 'VA', 'Unknown Album')
