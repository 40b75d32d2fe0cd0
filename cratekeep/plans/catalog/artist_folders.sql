-- The top-level folders that stand for an artist.
SELECT name, path, modified
FROM library_files
WHERE is_dir AND depth = 1 AND name NOT IN ('.stfolder', 'Playlists')
