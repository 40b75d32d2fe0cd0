WITH changed AS (
    SELECT * FROM library_files WHERE modified IS NULL OR modified >= TIMESTAMPTZ '2024-05-01 00:00:00+00'
), counted AS (
    SELECT album_path,
           (SELECT count(*) FROM changed WHERE parent = a.album_path)
               + (SELECT count(*) FROM changed WHERE path = a.album_path) AS changed_entries,
           (SELECT count(*) FROM catalog_tracks t WHERE t.album_path = a.album_path) AS tracks,
           coalesce((SELECT errors FROM catalog_errors e WHERE e.album_path = a.album_path), 0) AS errors,
           (SELECT round(sum(filesize), 2) FROM catalog_tracks t WHERE t.album_path = a.album_path) AS size
    FROM catalog_albums a
)
SELECT * FROM counted WHERE changed_entries > 0
