SELECT album_path, artist, album, a.year, count(*) AS tracks,
       string_agg(DISTINCT tagyear, ', ' ORDER BY tagyear) AS tagged,
       release_year,
       CASE WHEN release_year IS NULL THEN 'failed lookup'
            WHEN printf('%04d', release_year) = a.year THEN 'Folder'
            WHEN bool_or(regexp_extract(tagyear, '[0-9]{4}') = printf('%04d', release_year)) THEN 'Tag'
            ELSE '<>' END AS result
FROM fix_year_format
JOIN catalog_albums a USING (album_path)
LEFT JOIN lookup_release_dates USING (artist, album)
WHERE fix_year_format.status = 'conflict'
GROUP BY album_path, artist, album, a.year, release_year
