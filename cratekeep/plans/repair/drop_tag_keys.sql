SELECT path, raw_key, count(*) AS copies
FROM (SELECT path, unnest(raw_keys) AS raw_key FROM raw_tags SEMI JOIN catalog_tracks USING (path))
WHERE raw_key = 'covr' OR starts_with(raw_key, 'PRIV:')
GROUP BY path, raw_key
