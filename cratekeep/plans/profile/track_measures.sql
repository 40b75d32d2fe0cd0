-- One row per track and measure that applies to it, with the album's format.
SELECT format, measure, value
FROM (SELECT album_path, 'size' AS measure, filesize AS value FROM catalog_tracks
      UNION ALL
      SELECT album_path, 'mb_per_minute', filesize * 60 / duration_s FROM catalog_tracks WHERE duration_s > 0
      UNION ALL
      SELECT album_path, 'minutes', duration_s / 60 FROM catalog_tracks)
JOIN catalog_albums USING (album_path)
WHERE value IS NOT NULL
