WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([artist, tagartist]) AS name, unnest([tagartist, artist]) AS other
    FROM catalog_tracks
    WHERE tagartist NOT IN ('', artist)
      AND album_path IN (SELECT path FROM album_exceptions WHERE type = 'Artist Info-AKA')
), reach AS (
    SELECT name, name AS other FROM links
    UNION
    SELECT reach.name, links.other FROM reach JOIN links ON links.name = reach.other
)
SELECT name, min(other) AS group_name, count(*) AS group_size,
       name IN (SELECT name FROM artist_folders) AS has_folder,
       count(*) FILTER (other IN (SELECT name FROM artist_folders)) AS group_folders
FROM reach
GROUP BY name
