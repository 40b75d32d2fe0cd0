-- The listing after all events.
SELECT * FROM library_files ANTI JOIN winning_events USING (path)
UNION ALL BY NAME
SELECT path, parent, name, depth, is_dir, is_hidden, size_bytes, event_time AS modified, event_id
FROM winning_events
WHERE op = 'put'
