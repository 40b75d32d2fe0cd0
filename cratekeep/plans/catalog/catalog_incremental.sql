WITH new_tags AS (
    SELECT path, tags, raw_keys, duration_s, error FROM winning_events WHERE op = 'put'
    UNION ALL
    SELECT path, tags, raw_keys, duration_s, error FROM raw_tags
    WHERE path NOT IN (SELECT path FROM winning_events WHERE op = 'put')
), new_tracks AS (
    WITH library_files AS (SELECT * FROM merged_listing), raw_tags AS (SELECT * FROM new_tags)
    SELECT * FROM ($catalog_tracks)
), differences AS (
    SELECT *, if(path IN (SELECT path FROM catalog_tracks), 'update', 'insert') AS change
    FROM (SELECT * FROM new_tracks EXCEPT SELECT * FROM catalog_tracks)
    UNION ALL
    SELECT *, 'delete' FROM catalog_tracks ANTI JOIN new_tracks USING (path)
)
SELECT path, change, album_path, tagartist, tagalbum, tagyear, filesize FROM differences
