SELECT catalog_tracks.*, folder_path, year, format
FROM catalog_tracks JOIN catalog_albums USING (album_path)
