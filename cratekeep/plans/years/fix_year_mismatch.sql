WITH last_lines AS (
    SELECT line_no, album_path, folder_path, release_year, release_year::VARCHAR AS new_year, result
    FROM load_year_review JOIN catalog_albums USING (album_path)
    QUALIFY line_no = max(line_no) OVER (PARTITION BY album_path)
), wanted AS (
    SELECT folder_path, year, line_no,
           artist_path || '/' || title || ' (' || new_year || ') [' || format || ']' || tail AS new_path
    FROM last_lines JOIN album_folders USING (folder_path)
    WHERE release_year > 0 AND result = 'Tag'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY folder_path)
)
SELECT path, 'retag' AS op, tagyear AS old_value, new_year AS new_value, line_no, 'fixed' AS status
FROM last_lines JOIN catalog_tracks USING (album_path)
WHERE release_year > 0 AND result = 'Folder' AND ext <> '.ogg' AND tagyear IS DISTINCT FROM new_year
UNION ALL
SELECT folder_path, 'rename', year, new_path, line_no,
       if(new_path IN (SELECT path FROM library_files) OR count(*) OVER (PARTITION BY new_path) > 1,
          'collision', 'fixed')
FROM wanted
WHERE new_path <> folder_path
