-- The puts and deletes, each once.
SELECT * FROM library_events
WHERE op IN ('put', 'delete')
QUALIFY row_number() OVER (PARTITION BY event_id) = 1
