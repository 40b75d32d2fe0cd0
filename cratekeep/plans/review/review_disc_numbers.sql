WITH parsed AS (
    SELECT seq, album_path, action,
           if(action = 'set_disc', coalesce(value, '1'), value) AS disc,
           (SELECT max(position) FROM worklist_discs w WHERE w.album_path = d.album_path) AS tracks,
           regexp_full_match(selection, ' *[0-9]{1,9} *- *[0-9]{1,9} *') AS is_range,
           regexp_full_match(selection, ' *[0-9]{1,9} *(, *[0-9]{1,9} *)*') AS is_list,
           try_cast(regexp_extract_all(selection, '[0-9]+') AS BIGINT[]) AS numbers
    FROM accepted_decisions d
    WHERE action = 'drop_disc' OR regexp_full_match(disc, ' *[0-9]{1,9} *')
)
SELECT path, album_path, discnum AS old_value,
       CASE WHEN action <> 'drop_disc' THEN try_cast(disc AS BIGINT)::VARCHAR END AS new_value,
       seq
FROM parsed JOIN worklist_discs USING (album_path)
WHERE action IN ('set_disc', 'drop_disc')
   OR action = 'set_disc_selected' AND is_range AND numbers[1] >= 1 AND position BETWEEN numbers[1] AND numbers[2]
   OR action = 'set_disc_selected' AND is_list AND list_min(numbers) >= 1 AND list_max(numbers) <= tracks
      AND list_contains(numbers, position)
QUALIFY seq = max(seq) OVER (PARTITION BY path) AND old_value IS DISTINCT FROM new_value
