WITH counted AS (
    SELECT album_path, format,
           CASE lower(split_part(format, ' ', 1))
               WHEN 'mp3' THEN '.mp3' WHEN 'm4a' THEN '.m4a' WHEN 'aac' THEN '.m4a'
               WHEN 'ogg' THEN '.ogg' WHEN 'vorbis' THEN '.ogg' END AS expected_ext,
           count(*) FILTER (suffix = '.mp3') AS mp3_files,
           count(*) FILTER (suffix = '.m4a') AS m4a_files,
           count(*) FILTER (suffix = '.ogg') AS ogg_files,
           CASE WHEN count(DISTINCT suffix) > 1 THEN 'mixed'
                WHEN expected_ext IS NULL THEN 'unknown_label'
                WHEN min(suffix) <> expected_ext THEN 'wrong_label' END AS problem
    FROM album_entries
    WHERE is_audio
    GROUP BY album_path, format
)
SELECT * FROM counted WHERE problem IS NOT NULL
