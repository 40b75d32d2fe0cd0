SELECT artist, album, count(DISTINCT album_path) AS albums, count(DISTINCT year) AS years,
       count(DISTINCT format) AS formats, count(path) AS tracks, albums * tracks AS name_matches,
       round(sum(filesize), 2) AS size
FROM catalog_albums LEFT JOIN catalog_tracks USING (album_path, artist, album)
GROUP BY artist, album
HAVING albums > 1
