SELECT try_cast(regexp_extract(tagyear, '[0-9]{4}') AS INT) AS release_year, count(*) AS tracks
FROM catalog_tracks
GROUP BY release_year
