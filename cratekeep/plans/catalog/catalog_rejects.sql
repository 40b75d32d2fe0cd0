SELECT path, 'bad_folder_name' AS reason
FROM library_files
WHERE is_dir AND parent IN (SELECT path FROM artist_folders)
  AND path NOT IN (SELECT folder_path FROM album_folders)
UNION ALL
SELECT folder_path, 'no_album' FROM album_folders ANTI JOIN catalog_albums USING (folder_path)
UNION ALL
SELECT path, 'unreadable' FROM album_entries JOIN raw_tags USING (path) WHERE is_audio AND error IS NOT NULL
UNION ALL
SELECT path, 'not_read' FROM album_entries ANTI JOIN raw_tags USING (path) WHERE is_audio
UNION ALL
SELECT path, 'outside_album' FROM classified_entries ANTI JOIN album_entries USING (path) WHERE is_audio
UNION ALL
SELECT path, 'not_listed' FROM raw_tags ANTI JOIN library_files USING (path)
