WITH waiting AS (
    SELECT album_path, 'page' AS wanted, nullif(url, '') AS address, status <> 'no_page' AS arrived
    FROM year_conflict_report LEFT JOIN lookup_release_dates USING (artist, album)
    WHERE status IS DISTINCT FROM 'found'
    UNION ALL
    SELECT album_path, 'image', image_url, false FROM fix_missing_covers WHERE status = 'missing'
), explained AS (
    SELECT album_path, if(address IS NULL, 'answer', wanted) AS kind,
           coalesce(address, replace('artist=' || url_encode(a.artist) || '&album=' || url_encode(a.album), '%2F', '/'))
               AS target,
           CASE kind WHEN 'answer' THEN l.artist IS NOT NULL
                     WHEN 'page' THEN address IN (SELECT url FROM album_pages)
                     ELSE address IN (SELECT url FROM cover_blobs) END AS fetched,
           if(kind = 'answer', json_type(answer, '$.album') = 'OBJECT', arrived) AS worked
    FROM waiting
    JOIN catalog_albums a USING (album_path)
    LEFT JOIN latest_answers l ON l.artist = a.artist AND l.album = a.album
)
SELECT kind, target, CASE WHEN NOT fetched THEN 'never_fetched' WHEN worked THEN 'empty' ELSE 'failed' END AS reason,
       count(DISTINCT album_path) AS albums
FROM explained
GROUP BY ALL
