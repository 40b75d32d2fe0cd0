-- The first run into a folder.
SELECT *, 'added' AS change FROM album_lookups
