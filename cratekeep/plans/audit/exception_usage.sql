WITH needs AS (
    SELECT rule, album_path AS path FROM raw_findings WHERE rule <> 'mixed_discs'
    UNION
    SELECT rule, a.album_path FROM raw_findings JOIN catalog_albums a USING (artist, album)
    WHERE rule = 'mixed_discs'
), pairs AS (
    SELECT path, type, count(*) AS copies,
           CASE WHEN type ILIKE 'Artist %' THEN 'artist_either'
                WHEN type ILIKE 'Album %' THEN 'album_name'
                WHEN type = 'Temp MultiDisc' THEN 'mixed_discs' END AS rule
    FROM album_exceptions
    WHERE path IS NOT NULL AND type IS NOT NULL
    GROUP BY path, type
)
SELECT p.path, type, copies,
       CASE WHEN p.path NOT IN (SELECT album_path FROM catalog_albums) THEN 'stale'
            WHEN p.rule IS NULL THEN 'unknown_type'
            WHEN n.rule IS NOT NULL THEN 'needed'
            ELSE 'unused' END AS status
FROM pairs p LEFT JOIN needs n ON n.path = p.path AND n.rule = p.rule
