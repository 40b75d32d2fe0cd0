WITH keyed AS (
    SELECT ext, tags, unnest(['title', 'tracknumber', 'discnumber', 'artist', 'album', 'date', 'albumartist',
                              'composer', 'genre']) AS tag_key
    FROM catalog_tracks JOIN raw_tags USING (path)
)
SELECT ext, tag_key, count(*) AS tracks,
       count(*) FILTER (tags[tag_key][1] IS NULL) AS missing,
       count(*) FILTER (regexp_full_match(tags[tag_key][1], ' *')) AS blank,
       tracks - missing - blank AS filled,
       count(*) FILTER (len(tags[tag_key]) > 1) AS several
FROM keyed
GROUP BY ext, tag_key
