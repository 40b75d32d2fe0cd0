WITH asked AS (
    SELECT artist_path AS path, seq, f.artist,
           if(rule = 'artist_untagged',
              (SELECT first(tagartist ORDER BY t.path) FROM catalog_tracks t
               WHERE t.album_path = d.album_path AND tagartist IS NOT NULL),
              value) AS new_name
    FROM accepted_decisions d JOIN catalog_albums USING (album_path) JOIN album_folders f USING (folder_path)
    WHERE action = 'rename_artist'
    QUALIFY seq = max(seq) OVER (PARTITION BY artist_path)
), planned AS (
    SELECT path, seq, new_name,
           CASE WHEN new_name NOT IN ('', '.', '..') AND new_name NOT LIKE '%/%'
                THEN left(path, -length(artist)) || new_name END AS new_path
    FROM asked
)
SELECT *,
       CASE WHEN new_path IS NULL THEN 'invalid'
            WHEN new_path = path THEN 'unchanged'
            WHEN new_path IN (SELECT path FROM library_files) OR count(*) OVER (PARTITION BY new_path) > 1
                THEN 'collision'
            ELSE 'renamed' END AS status
FROM planned
