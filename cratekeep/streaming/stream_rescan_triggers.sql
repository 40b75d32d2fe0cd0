WITH paused AS (
    SELECT *, epoch_us(event_time) - epoch_us(lag(event_time) OVER in_order) > 600000000 AS after_pause
    FROM distinct_events
    WINDOW in_order AS (PARTITION BY parent ORDER BY event_time, event_id)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY parent ORDER BY event_time, event_id) AS burst
    FROM paused
)
SELECT parent, min(event_time) AS first_time, max(event_time) AS last_time,
       count(*) FILTER (op = 'put') AS puts, count(*) FILTER (op = 'delete') AS deletes,
       count(DISTINCT path) AS paths
FROM numbered
GROUP BY parent, burst
