WITH outcomes AS (
    SELECT 'fix_hidden_images' AS job, status, unhide FROM fix_hidden_images
    UNION ALL SELECT 'fix_year_format', status, false FROM fix_year_format
    UNION ALL SELECT 'fix_year_mismatch', status, false FROM fix_year_mismatch
    UNION ALL SELECT 'fix_year_missing', status, false FROM fix_year_missing
    UNION ALL SELECT 'fix_embedded_extract', status, false FROM fix_embedded_extract
    UNION ALL SELECT 'fix_embedded_strip', status, false FROM fix_embedded_strip
    UNION ALL SELECT 'fix_missing_covers', status, false FROM fix_missing_covers
    UNION ALL SELECT 'fix_cover_names', status, false FROM fix_cover_names
    UNION ALL SELECT 'fix_placeholder_artists', status, false FROM fix_placeholder_artists
)
SELECT job, status, count(*) AS items, 100 * count(*) / sum(count(*)) OVER (PARTITION BY job) AS percent,
       count(*) FILTER (unhide) AS unhidden
FROM outcomes
GROUP BY job, status
