WITH beneath AS (
    SELECT *, unnest(list_transform(range(2, len(parts)), lambda n: array_to_string(parts[:n], '/'))) AS above
    FROM (SELECT *, string_split(path, '/') AS parts FROM classified_entries)
)
SELECT d.path, count(*) FILTER (NOT b.is_dir) AS files, count(*) FILTER (b.is_audio) AS audio_files,
       coalesce(sum(b.size_bytes) FILTER (NOT b.is_dir), 0)::BIGINT AS bytes,
       coalesce(max(b.depth) - d.depth, 0) AS levels,
       greatest(d.modified, max(b.modified)) AS newest
FROM library_files d LEFT JOIN beneath b ON b.above = d.path
WHERE d.is_dir
GROUP BY d.path, d.depth, d.modified
