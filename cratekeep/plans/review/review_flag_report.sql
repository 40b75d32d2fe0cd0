WITH flags AS (
    SELECT rule, album_path, seq, nullif(note, '') AS note
    FROM accepted_decisions
    WHERE action = 'flag'
    QUALIFY seq = max(seq) OVER (PARTITION BY rule, album_path)
), shown AS (
    SELECT *,
           CASE WHEN rule LIKE 'artist%' THEN tagartist
                WHEN rule = 'mixed_discs' THEN discnum
                WHEN tagalbum <> album THEN tagalbum END AS tag_value
    FROM flags JOIN catalog_tracks USING (album_path)
)
SELECT rule, album_path, artist, album, seq, note,
       string_agg(DISTINCT tag_value, '|' ORDER BY tag_value) AS tag_values,
       string_agg(DISTINCT tagalbumartist, '|' ORDER BY tagalbumartist)
           FILTER (rule IN ('artist_both', 'artist_either')) AS album_artists
FROM shown
GROUP BY rule, album_path, artist, album, seq, note
