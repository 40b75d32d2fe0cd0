SELECT path, album_path, year, tagyear,
       CASE WHEN left(tagyear, 4) <> year THEN 'conflict'
            WHEN ext = '.ogg' THEN 'skipped'
            ELSE 'fixed' END AS status,
       CASE WHEN status = 'fixed' THEN year END AS new_value
FROM dated_tracks
WHERE length(tagyear) > 4
