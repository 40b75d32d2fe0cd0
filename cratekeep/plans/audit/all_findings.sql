-- The rule and album of every finding.
SELECT 'year_format' AS rule, album_path FROM fix_year_format
UNION ALL SELECT 'year_missing', album_path FROM fix_year_missing
UNION ALL SELECT 'placeholder_artist', album_path FROM fix_placeholder_artists
UNION ALL SELECT 'album_name', album_path FROM worklist_album_tags
UNION ALL SELECT rule, album_path FROM open_findings WHERE rule <> 'album_name'
UNION ALL SELECT 'no_cover', album_path FROM catalog_album_contents WHERE images IS NULL
UNION ALL SELECT 'single_image', album_path FROM catalog_album_contents WHERE images = 1
UNION ALL SELECT 'hidden_images', album_path FROM catalog_album_contents WHERE hidden > 0
UNION ALL SELECT DISTINCT 'embedded_art', album_path FROM catalog_tracks WHERE tagpicture = 1
