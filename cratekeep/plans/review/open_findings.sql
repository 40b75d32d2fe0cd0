-- The findings that no exception excuses.
SELECT * FROM raw_findings f
WHERE NOT EXISTS (
          SELECT 1 FROM album_exceptions e
          WHERE e.path = f.album_path
            AND (rule LIKE 'artist%' AND e.type ILIKE 'Artist %' OR rule = 'album_name' AND e.type ILIKE 'Album %'))
  AND NOT EXISTS (
          SELECT 1 FROM catalog_exceptions e
          WHERE rule = 'mixed_discs' AND e.type = 'Temp MultiDisc' AND e.artist = f.artist AND e.album = f.album)
