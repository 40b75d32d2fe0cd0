WITH rules (rule) AS (
    VALUES ('year_format'), ('year_missing'), ('placeholder_artist'), ('album_name'), ('artist_untagged'),
           ('artist_both'), ('artist_either'), ('mixed_discs'), ('no_cover'), ('single_image'),
           ('hidden_images'), ('embedded_art')
)
SELECT rule, count(album_path) AS findings, count(DISTINCT album_path) AS albums
FROM rules LEFT JOIN all_findings USING (rule)
GROUP BY rule
