SELECT CASE grouping(format, decade) WHEN 0 THEN 'both' WHEN 1 THEN 'format' WHEN 2 THEN 'decade'
                                     ELSE 'total' END AS level,
       format, decade, count(DISTINCT artist) AS artists, count(DISTINCT album_path) AS albums,
       count(*) AS tracks, coalesce(round(sum(filesize), 2), 0) AS size,
       coalesce(sum(duration_s), 0)::BIGINT AS seconds
FROM (SELECT *, coalesce(nullif(regexp_extract(year, '([0-9]{3})[0-9]', 1), '') || '0s', 'unknown') AS decade
      FROM catalog_tracks JOIN catalog_albums USING (album_path, artist, album))
GROUP BY CUBE (format, decade)
