-- The listing with each name's suffix and stem, and whether the entry is audio or an image.
WITH split AS (
    SELECT *, regexp_extract(name, '(?s)^.+(\.[^.]+)$', 1) AS suffix FROM library_files
)
SELECT *,
       left(name, length(name) - length(suffix)) AS stem,
       NOT is_dir AND suffix IN ('.mp3', '.m4a', '.ogg') AS is_audio,
       NOT is_dir AND regexp_full_match(suffix, '(?i)\.(jpe?g|gif|png|tiff?|webp|bmp)') AS is_image
FROM split
