-- The distinct raw keys of each M4A track without a comment.
SELECT DISTINCT *
FROM (SELECT path, album_path, unnest(raw_keys) AS raw_key
      FROM catalog_tracks JOIN raw_tags USING (path)
      WHERE ext = '.m4a' AND tagcomment IS NULL)
WHERE raw_key IS NOT NULL
