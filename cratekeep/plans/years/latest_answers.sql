-- The latest answer of the web service for each artist and album; null if it is not JSON.
SELECT artist, album, CASE WHEN json_valid(response_json) THEN response_json END AS answer
FROM album_info
QUALIFY row_number() OVER (PARTITION BY artist, album ORDER BY fetched_at DESC) = 1
