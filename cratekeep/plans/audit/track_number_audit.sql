WITH numbered AS (
    SELECT album_path,
           coalesce(nullif(try_cast(regexp_extract(discnum, '^([0-9]{1,4})(/|$)', 1) AS INT), 0), 1) AS disc,
           coalesce(try_cast(regexp_extract(tracknum, '^([0-9]{1,4})(/|$)', 1) AS INT), 0) AS number
    FROM catalog_tracks
)
SELECT album_path, disc, count(*) AS tracks, count(*) FILTER (number = 0) AS unnumbered, max(number) AS highest,
       count(*) FILTER (number > 0) - count(DISTINCT number) FILTER (number > 0) AS repeated,
       max(number) - count(DISTINCT number) FILTER (number > 0) AS gaps
FROM numbered
GROUP BY album_path, disc
HAVING unnumbered + repeated + gaps > 0
