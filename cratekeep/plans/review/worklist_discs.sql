SELECT path, album_path, row_number() OVER (PARTITION BY album_path ORDER BY path) AS position,
       discnum, tracknum, tagname, coalesce(discnum, '0') = '0' AS suspect
FROM finding_tracks
WHERE rule = 'mixed_discs'
