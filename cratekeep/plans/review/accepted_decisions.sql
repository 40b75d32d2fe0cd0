-- The decisions that count, with all their columns.
SELECT * FROM review_decisions WHERE seq IN (SELECT seq FROM route_decisions WHERE status = 'accepted')
