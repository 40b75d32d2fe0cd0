SELECT raw_key, count(*) AS files FROM mp4_keys GROUP BY raw_key
