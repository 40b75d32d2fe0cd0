WITH entries AS (
    SELECT path, name, depth, is_dir, size_bytes, -1 AS sign FROM library_files
    UNION ALL
    SELECT path, name, depth, is_dir, size_bytes, 1 FROM merged_listing
)
SELECT split_part(path, '/', 3) AS artist,
       count(*) FILTER (sign = 1) AS audio_files,
       coalesce(sum(size_bytes) FILTER (sign = 1), 0)::BIGINT AS audio_bytes,
       sum(sign)::BIGINT AS file_change,
       coalesce(sum(sign * size_bytes), 0)::BIGINT AS byte_change
FROM entries
WHERE depth >= 2 AND NOT is_dir AND regexp_full_match(name, '.+\.(mp3|m4a|ogg)')
  AND artist NOT IN ('.stfolder', 'Playlists')
GROUP BY artist
