SELECT folder_path AS album_path, folder_path, artist, title AS album, year, format
FROM album_folders
WHERE has_audio
UNION ALL
SELECT d.path, folder_path, artist, title || ' ' || d.name, year, format
FROM album_folders f JOIN library_files d ON d.parent = f.folder_path
WHERE NOT has_audio AND d.is_dir
