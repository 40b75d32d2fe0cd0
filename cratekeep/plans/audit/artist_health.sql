WITH scored AS (
    SELECT artist, album_path,
           count(DISTINCT rule) FILTER (rule IN ('year_format', 'year_missing')) AS on_years,
           count(DISTINCT rule) FILTER (rule IN ('no_cover', 'hidden_images', 'embedded_art')) AS on_art,
           count(DISTINCT rule)
               FILTER (rule IN ('placeholder_artist', 'artist_either', 'album_name', 'mixed_discs')) AS on_tags,
           on_years + on_art + on_tags AS broken
    FROM catalog_albums LEFT JOIN all_findings USING (album_path)
    GROUP BY artist, album_path
)
SELECT artist, count(*) AS albums,
       count(*) FILTER (on_years > 0) AS year_albums,
       count(*) FILTER (on_art > 0) AS art_albums,
       count(*) FILTER (on_tags > 0) AS tag_albums,
       avg((broken = 0)::INT) AS clean_share,
       first(album_path ORDER BY broken DESC, album_path) FILTER (broken > 0) AS worst_album,
       max(broken) AS worst_rules
FROM scored
GROUP BY artist
