WITH edited AS (
    SELECT *, regexp_replace(path, '/[^/]*$', '') AS parent, regexp_extract(path, '[^/]*$') AS name
    FROM apply_file_edits
), moves AS (
    WITH library_files AS (SELECT * FROM edited) SELECT * FROM ($apply_renames)
), moved AS (
    SELECT coalesce(new_path, path) AS final_path, * FROM edited LEFT JOIN moves USING (path)
), rebuilt AS (
    WITH library_files AS (
        SELECT final_path AS path, regexp_replace(final_path, '/[^/]*$', '') AS parent,
               regexp_extract(final_path, '[^/]*$') AS name, len(string_split(final_path, '/')) - 2 AS depth,
               is_dir, is_hidden, size_bytes, NULL AS modified
        FROM moved
    ), raw_tags AS (
        SELECT final_path AS path, tags, raw_keys, duration_s, error
        FROM edited_tags JOIN moved USING (path)
        WHERE status <> 'created'
    )
    SELECT * FROM ($audit_totals)
)
SELECT rule, given.findings AS findings_before, given.albums AS albums_before,
       rebuilt.findings AS findings_after, rebuilt.albums AS albums_after
FROM audit_totals given JOIN rebuilt USING (rule)
