WITH items AS (
    SELECT 'embedded' AS origin, coalesce(picture.mime, 'none') AS declared, picture.data AS content
    FROM raw_tags
    WHERE picture IS NOT NULL
    UNION ALL
    SELECT 'download', 'image/webp', content FROM latest_downloads
), typed AS (
    SELECT *, nullif(hex(content), '') AS digits,
           CASE WHEN digits IS NULL THEN 'empty'
                WHEN digits LIKE 'FFD8FF%' THEN 'jpeg'
                WHEN digits LIKE '89504E470D0A1A0A%' THEN 'png'
                WHEN left(digits, 12) IN (hex('GIF87a'), hex('GIF89a')) THEN 'gif'
                WHEN digits LIKE hex('RIFF') || '________' || hex('WEBP') || '%' THEN 'webp'
                ELSE 'unknown' END AS actual
    FROM items
)
SELECT origin, declared, actual, count(*) AS pictures, count(DISTINCT digits) AS distinct_pictures,
       coalesce(sum(octet_length(content)), 0)::BIGINT AS bytes
FROM typed
GROUP BY origin, declared, actual
