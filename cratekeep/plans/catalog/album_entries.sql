-- The entries directly in an album, with the album's columns.
SELECT * FROM classified_entries e JOIN catalog_albums a ON e.parent = a.album_path
