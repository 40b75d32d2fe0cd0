WITH remaining AS (
    SELECT *, is_hidden AND EXISTS (SELECT 1 FROM file_edits e WHERE e.path = f.path AND op = 'unhide') AS shown
    FROM library_files f
    WHERE is_dir OR NOT EXISTS (SELECT 1 FROM file_edits e WHERE e.path = f.path AND op = 'delete')
)
SELECT path, is_dir, is_hidden AND NOT shown AS is_hidden, size_bytes,
       if(shown, 'unhidden', 'kept') AS status, NULL::VARCHAR AS content_sha256
FROM remaining
UNION ALL
SELECT path, false, false, octet_length(content), 'created', sha256(content)
FROM file_edits
WHERE op = 'create' AND octet_length(content) > 0
  AND path NOT IN (SELECT path FROM remaining)
  AND regexp_extract(path, '(?s)^(.*)/[^/]+$', 1) IN (SELECT path FROM library_files WHERE is_dir)
QUALIFY row_number() OVER (PARTITION BY path ORDER BY seq DESC) = 1
