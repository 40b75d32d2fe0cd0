SELECT path, album_path,
       if(ext = '.ogg', 'skipped', 'fixed') AS status,
       if(ext = '.ogg', NULL, year) AS new_value
FROM dated_tracks
WHERE tagyear IS NULL AND length(year) < 5
