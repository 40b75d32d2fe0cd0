WITH RECURSIVE puts AS (
    SELECT *, row_number() OVER (ORDER BY event_time, event_id) AS place
    FROM (SELECT DISTINCT event_id, event_time, path, moved_from FROM library_events WHERE op = 'put')
), steps AS (
    SELECT m.event_id, m.path, m.moved_from, m.place, max(p.place) AS earlier
    FROM puts m LEFT JOIN puts p ON p.path = m.moved_from AND p.place < m.place
    WHERE m.moved_from IS NOT NULL
    GROUP BY ALL
), chains AS (
    SELECT event_id, path, moved_from, earlier, 1::BIGINT AS length FROM steps
    UNION ALL
    SELECT c.event_id, c.path, s.moved_from, s.earlier, length + 1 FROM chains c JOIN steps s ON s.place = c.earlier
)
SELECT event_id, path, arg_max(moved_from, length) AS origin_path, max(length) AS moves,
       origin_path = path AS back_home
FROM chains
GROUP BY event_id, path
