-- The last put or delete of each path.
SELECT * FROM distinct_events
QUALIFY row_number() OVER (PARTITION BY path ORDER BY event_time DESC, event_id DESC) = 1
