SELECT path, album_path, year, tagyear,
       length(tagyear) > 4 AS too_long,
       length(tagyear) <> 4 AS wrong_length,
       tagyear <> year AS differs
FROM dated_tracks
WHERE wrong_length OR differs
