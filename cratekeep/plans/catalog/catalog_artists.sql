SELECT name, path,
       (SELECT nullif(count(*), 0) FROM catalog_albums WHERE artist = a.name) AS albums,
       (SELECT nullif(count(*), 0) FROM catalog_tracks WHERE artist = a.name) AS tracks,
       (SELECT round(sum(filesize), 2) FROM catalog_tracks WHERE artist = a.name) AS size,
       (SELECT string_agg(e.suffix, ',' ORDER BY e.path) FROM classified_entries e
        WHERE e.parent = a.path AND NOT e.is_dir AND e.suffix <> '') AS other,
       modified
FROM artist_folders a
