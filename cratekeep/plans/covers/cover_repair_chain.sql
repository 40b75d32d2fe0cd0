WITH listed AS (
    SELECT *, 'folder' AS source FROM library_files
), extracted AS (
    SELECT * FROM listed
    UNION ALL BY NAME
    SELECT new_path AS path, album_path AS parent, parse_filename(new_path, 'forward_slash') AS name,
           false AS is_dir, false AS is_hidden, content_bytes AS size_bytes, 'embedded' AS source
    FROM fix_embedded_extract
    WHERE status = 'created'
), stripping AS (
    WITH library_files AS (SELECT * FROM extracted) SELECT * FROM ($fix_embedded_strip)
), downloading AS (
    WITH library_files AS (SELECT * FROM extracted) SELECT * FROM ($fix_missing_covers)
), downloaded AS (
    SELECT * FROM extracted
    UNION ALL BY NAME
    SELECT new_path AS path, album_path AS parent, 'folder.webp' AS name,
           false AS is_dir, false AS is_hidden, octet_length(content) AS size_bytes, 'download' AS source
    FROM downloading JOIN latest_downloads ON url = image_url
    WHERE status = 'created'
), thinning AS (
    WITH library_files AS (SELECT * FROM downloaded) SELECT * FROM ($fix_hidden_images)
), thinned AS (
    SELECT f.* REPLACE (coalesce(new_path, f.path) AS path,
                        coalesce(parse_filename(new_path, 'forward_slash'), name) AS name,
                        is_hidden AND unhide IS NOT TRUE AS is_hidden)
    FROM downloaded f LEFT JOIN thinning t ON t.path = f.path
    WHERE status IS DISTINCT FROM 'deleted'
), naming AS (
    WITH library_files AS (SELECT * FROM thinned) SELECT * FROM ($fix_cover_names)
), visible AS (
    WITH library_files AS (
        SELECT f.* REPLACE (coalesce(parse_filename(new_path, 'forward_slash'), name) AS name)
        FROM thinned f LEFT JOIN naming n ON n.path = f.path AND n.status = 'renamed'
    )
    SELECT parent AS album_path, name, size_bytes, source, count(*) OVER (PARTITION BY parent) AS images
    FROM ($classified_entries)
    WHERE is_image AND NOT is_hidden
    QUALIFY name = min(name) OVER (PARTITION BY parent)
)
SELECT album_path, coalesce(images, 0) AS images, name AS cover_name, size_bytes AS cover_bytes,
       coalesce(source, 'none') AS cover_source,
       (SELECT count(*) FROM stripping s WHERE s.album_path = a.album_path) AS stripped_tracks,
       (SELECT count(*) FROM thinning t WHERE t.album_path = a.album_path AND status = 'deleted') AS deleted_images
FROM catalog_albums a LEFT JOIN visible USING (album_path)
