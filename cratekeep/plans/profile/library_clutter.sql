SELECT kind, ending AS suffix, count(*) AS entries, count(DISTINCT album_path) AS albums,
       coalesce(sum(size_bytes), 0)::BIGINT AS bytes
FROM (SELECT album_path, size_bytes, if(is_dir, '', suffix) AS ending,
             CASE WHEN is_dir THEN 'subfolder'
                  WHEN is_audio THEN 'audio'
                  WHEN is_image AND is_hidden THEN 'hidden_image'
                  WHEN is_image THEN 'image'
                  ELSE 'other' END AS kind
      FROM album_entries)
GROUP BY kind, ending
