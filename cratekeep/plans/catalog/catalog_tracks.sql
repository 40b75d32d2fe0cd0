SELECT path, album_path, artist, album, stem AS filename, suffix AS ext,
       tags['title'][1] AS tagname,
       tags['tracknumber'][1] AS tracknum,
       tags['discnumber'][1] AS discnum,
       tags['artist'][1] AS tagartist,
       tags['album'][1] AS tagalbum,
       tags['date'][1] AS tagyear,
       tags['albumartist'][1] AS tagalbumartist,
       tags['composer'][1] AS composer,
       tags['genre'][1] AS genre,
       CASE WHEN suffix = '.mp3'
                THEN coalesce(len(list_filter(raw_keys, lambda k: starts_with(k, 'COMM'))) > 0, false)::INT
            WHEN list_contains(map_keys(tags), 'comment') THEN 1 END AS tagcomment,
       coalesce(suffix = '.mp3' AND list_contains(raw_keys, 'APIC:'), false)::INT AS tagpicture,
       round_even(size_bytes * 100 / 1048576, 0) / 100 AS filesize,
       duration_s
FROM album_entries JOIN raw_tags USING (path)
WHERE is_audio AND error IS NULL
