WITH ordered AS (
    SELECT seq, path, tag_key, old_value,
           if(op = 'set', new_value, NULL) AS leaves,
           if(row_number() OVER edits = 1, tags[tag_key][1], lag(leaves) OVER edits) AS value_before,
           lead(seq) OVER edits IS NOT NULL AS overridden
    FROM valid_tag_edits JOIN raw_tags USING (path)
    WHERE op <> 'drop_raw'
    WINDOW edits AS (PARTITION BY path, tag_key ORDER BY seq)
)
SELECT seq, path, tag_key, value_before,
       old_value IS DISTINCT FROM value_before AS outdated,
       leaves IS NOT DISTINCT FROM value_before AS no_effect,
       overridden
FROM ordered
