WITH checked AS (
    SELECT *,
           rule IN ('artist_both', 'artist_either') AS two_tags,
           two_tags OR rule = 'artist_untagged' AS on_artists,
           CASE WHEN action IN ('flag', 'skip') THEN on_artists OR rule IN ('album_name', 'mixed_discs')
                WHEN action IN ('set_artist', 'set_album_artist', 'rename_artist') THEN on_artists
                WHEN action IN ('set_both', 'drop_album_artist') THEN two_tags
                WHEN action IN ('set_album', 'rename_album') THEN rule = 'album_name'
                WHEN action IN ('set_disc', 'set_disc_selected', 'drop_disc') THEN rule = 'mixed_discs'
                WHEN action = 'ignore' THEN
                    CASE WHEN value IN ('Artist DirChar', 'Artist Info-AKA') THEN on_artists
                         WHEN value = 'Artist Mix' THEN two_tags
                         WHEN value IN ('Album DirChars', 'Album ExtraInfo') THEN rule = 'album_name'
                         WHEN value = 'Temp MultiDisc' THEN rule = 'mixed_discs' END
           END AS on_menu,
           min(seq) FILTER (action = 'skip') OVER (PARTITION BY rule, album_path) AS first_skip
    FROM review_decisions
)
SELECT seq, d.rule, d.album_path, action,
       CASE WHEN on_menu IS NOT TRUE THEN 'invalid'
            WHEN f.rule IS NULL THEN 'no_finding'
            WHEN first_skip < seq THEN 'after_skip'
            ELSE 'accepted' END AS status
FROM checked d LEFT JOIN open_findings f ON f.rule = d.rule AND f.album_path = d.album_path
