SELECT try_cast(regexp_extract(year, '[0-9]{4}') AS INT) AS release_year,
       count(*) AS albums, count(DISTINCT folder_path) AS folders
FROM catalog_albums
GROUP BY release_year
