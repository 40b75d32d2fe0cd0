WITH wanted AS (
    SELECT folder_path, printf('%04d', release_year) AS new_year,
           artist_path || '/' || title || ' (' || new_year || ') [' || f.format || ']' || tail AS new_path
    FROM year_conflict_report
    JOIN catalog_albums USING (album_path)
    JOIN album_folders f USING (folder_path)
    WHERE result = 'Tag'
    QUALIFY album_path = min(album_path) OVER (PARTITION BY folder_path)
), renamed AS (
    SELECT folder_path, new_year
    FROM wanted
    WHERE new_path NOT IN (SELECT path FROM library_files)
    QUALIFY count(*) OVER (PARTITION BY new_path) = 1
), steps AS (
    SELECT t.path, t.tagyear, t.year,
           coalesce(renamed.new_year, t.year) AS final_year,
           coalesce(f.new_value, t.tagyear) AS shortened,
           if(c.result = 'Folder' AND t.ext <> '.ogg', printf('%04d', c.release_year), shortened) AS settled,
           if(settled IS NULL AND t.ext <> '.ogg' AND length(final_year) < 5, final_year, settled) AS filled
    FROM dated_tracks t
    LEFT JOIN fix_year_format f ON f.path = t.path
    LEFT JOIN year_conflict_report c ON c.album_path = t.album_path
    LEFT JOIN renamed ON renamed.folder_path = t.folder_path
)
SELECT path, tagyear AS old_tagyear, filled AS new_tagyear, year AS old_year, final_year AS new_year,
       CASE WHEN filled IS DISTINCT FROM settled THEN 3
            WHEN settled IS DISTINCT FROM shortened THEN 2
            WHEN shortened IS DISTINCT FROM tagyear THEN 1 END AS changed_in
FROM steps
WHERE filled IS DISTINCT FROM tagyear OR final_year <> year
