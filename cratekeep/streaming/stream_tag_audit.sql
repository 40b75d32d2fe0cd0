WITH puts AS (
    SELECT event_id, path, album_path, artist, album, year,
           tags['date'][1] AS tagyear, tags['artist'][1] AS tagartist,
           tags['albumartist'][1] AS tagalbumartist, tags['album'][1] AS tagalbum,
           EXISTS (SELECT 1 FROM album_exceptions e WHERE e.path = album_path AND type ILIKE 'Artist %')
               AS artist_excused,
           EXISTS (SELECT 1 FROM album_exceptions e WHERE e.path = album_path AND type ILIKE 'Album %')
               AS album_excused
    FROM distinct_events JOIN catalog_albums ON parent = album_path
    WHERE op = 'put' AND error IS NULL AND NOT is_dir AND regexp_full_match(name, '.+\.(mp3|m4a|ogg)')
)
SELECT event_id, 'year_format' AS rule, path, album_path, tagyear AS tag_value FROM puts
WHERE length(tagyear) > 4
UNION ALL
SELECT event_id, 'year_missing', path, album_path, tagyear FROM puts
WHERE tagyear IS NULL AND length(year) < 5
UNION ALL
SELECT event_id, 'placeholder_artist', path, album_path, tagalbumartist FROM puts
WHERE tagalbumartist IN ('Various Artists', 'Various', 'VA', 'Unknown Album')
UNION ALL
SELECT event_id, 'artist_tag', path, album_path, tagartist FROM puts
WHERE tagartist <> artist AND NOT artist_excused
UNION ALL
SELECT event_id, 'album_artist_tag', path, album_path, tagalbumartist FROM puts
WHERE tagalbumartist <> artist AND NOT artist_excused
UNION ALL
SELECT event_id, 'album_name', path, album_path, tagalbum FROM puts
WHERE tagalbum <> album AND NOT album_excused
