SELECT DISTINCT artist, album, type, path
FROM album_exceptions
WHERE type IS NOT NULL AND path IN (SELECT album_path FROM catalog_albums)
