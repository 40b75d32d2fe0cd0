SELECT rule, album_path, count(*) AS decisions,
       (SELECT count(*) FROM route_decisions r
        WHERE r.rule = d.rule AND r.album_path = d.album_path AND status = 'after_skip') AS cut_off,
       max(seq) AS last_seq, arg_max(action, seq) AS last_action,
       arg_max(value, seq) FILTER (action = 'ignore') AS exception_type,
       bool_or(action = 'flag') AS flagged
FROM accepted_decisions d
GROUP BY rule, album_path
