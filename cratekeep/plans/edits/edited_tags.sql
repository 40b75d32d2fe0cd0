-- The tags table after the queued edits.
WITH winners AS (
    SELECT * FROM valid_tag_edits
    WHERE op <> 'drop_raw'
    QUALIFY seq = max(seq) OVER (PARTITION BY path, tag_key)
), stored AS (
    SELECT path, unnest(map_keys(tags)) AS tag_key, unnest(map_values(tags)) AS tag_values FROM raw_tags
), maps AS (
    SELECT path, map(list(tag_key ORDER BY tag_key), list(tag_values ORDER BY tag_key)) AS tags
    FROM (SELECT * FROM stored ANTI JOIN winners USING (path, tag_key)
          UNION ALL
          SELECT path, tag_key, [new_value] FROM winners WHERE op = 'set')
    GROUP BY path
), counts AS (
    SELECT path, count(*) AS edits, list(tag_key) FILTER (op = 'drop_raw') AS dropped
    FROM valid_tag_edits
    GROUP BY path
)
SELECT path, maps.tags,
       list_filter(raw_keys, lambda k: list_contains(dropped, k) IS NOT TRUE) AS raw_keys,
       picture IS NOT NULL AND list_contains(dropped, 'APIC:') IS NOT TRUE AS has_picture,
       duration_s, error, coalesce(edits, 0) AS edits
FROM raw_tags LEFT JOIN maps USING (path) LEFT JOIN counts USING (path)
