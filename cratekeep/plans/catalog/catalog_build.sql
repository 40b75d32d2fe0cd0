SELECT (SELECT count(*) FROM artist_folders) AS artists,
       (SELECT count(*) FROM catalog_albums) AS albums,
       (SELECT count(DISTINCT album_path) FROM album_entries WHERE is_audio) AS albums_with_audio,
       (SELECT count(*) FROM catalog_tracks) AS tracks,
       (SELECT count(*) FROM catalog_errors) AS errors,
       (SELECT count(*) FROM catalog_exceptions) AS exceptions,
       (SELECT coalesce(round(sum(filesize), 2), 0) FROM catalog_tracks) AS size
