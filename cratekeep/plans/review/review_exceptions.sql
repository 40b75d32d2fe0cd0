WITH saved AS (
    SELECT DISTINCT path, type, true AS was_saved FROM catalog_exceptions
), ignored AS (
    SELECT album_path AS path, value AS type, min(seq) AS seq
    FROM accepted_decisions
    WHERE action = 'ignore'
    GROUP BY ALL
)
SELECT path, type, artist, album, was_saved IS NULL AS is_new, seq
FROM saved FULL JOIN ignored USING (path, type) JOIN catalog_albums ON album_path = path
