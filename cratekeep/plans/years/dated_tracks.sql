-- Each track's date tag beside the year of its folder.
SELECT t.path, album_path, a.folder_path, t.ext, a.year, t.tagyear
FROM catalog_tracks t JOIN catalog_albums a USING (album_path)
