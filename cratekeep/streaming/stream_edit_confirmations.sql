SELECT seq, e.path, tag_key, event_id,
       CASE WHEN event_id IS NULL THEN 'unseen'
            WHEN e.op = 'set' AND tags[tag_key][1] = new_value THEN 'confirmed'
            WHEN e.op = 'delete' AND tags[tag_key][1] IS NULL THEN 'confirmed'
            ELSE 'contradicted' END AS status
FROM tag_edits e
LEFT JOIN distinct_events p
       ON p.path = e.path AND p.op = 'put' AND p.error IS NULL
      AND epoch_us(event_time) - epoch_us(queued_at) BETWEEN 0 AND 3600000000
WHERE e.path IS NOT NULL AND tag_key IS NOT NULL AND (e.op = 'delete' OR e.op = 'set' AND new_value IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY event_time, event_id) = 1
