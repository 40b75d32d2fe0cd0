SELECT make_timestamp(epoch_us(event_time))::DATE AS day,
       CASE WHEN is_dir THEN 'folder'
            WHEN regexp_full_match(name, '.+\.(mp3|m4a|ogg)') THEN 'audio'
            WHEN regexp_full_match(name, '(?i).+\.(jpe?g|gif|png|tiff?|webp|bmp)') THEN 'image'
            ELSE 'other' END AS kind,
       count(*) FILTER (op = 'put') AS puts,
       count(*) FILTER (op = 'delete') AS deletes,
       coalesce(sum(size_bytes) FILTER (op = 'put'), 0)::BIGINT AS put_bytes,
       count(error) FILTER (op = 'put') AS read_errors,
       count(*) FILTER (epoch_us(received_at) - epoch_us(event_time) > 3600000000) AS late_events
FROM distinct_events
GROUP BY day, kind
