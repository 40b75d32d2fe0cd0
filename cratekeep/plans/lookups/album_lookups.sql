-- What all fetches so far say about each album.
WITH covers AS (
    SELECT artist, album,
           CASE WHEN json_type(answer, '$.album.image[2]."#text"') = 'VARCHAR'
                THEN nullif(json_extract_string(answer, '$.album.image[2]."#text"'), '') END AS image_url
    FROM latest_answers
)
SELECT artist, album, dates.url, release_year, image_url, sha256(content) AS cover_sha256
FROM lookup_release_dates dates
JOIN covers USING (artist, album)
LEFT JOIN latest_downloads downloads ON downloads.url = image_url AND octet_length(content) > 0
