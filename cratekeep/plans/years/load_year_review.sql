WITH matched AS (
    SELECT line_no,
           regexp_extract(line || ',', '^' || repeat('("(?:[^"]|"")*"|[^",\r\n]*),', 5) || '$',
                          ['a', 'b', 'c', 'd', 'e']) AS raw
    FROM year_review
    WHERE line <> '' AND line <> 'album_path,year,tagged,release_year,result'
), unquoted AS (
    SELECT line_no,
           list_transform([raw.a, raw.b, raw.c, raw.d, raw.e],
                          lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')) AS field
    FROM matched
)
SELECT line_no, true AS valid, field[1] AS album_path, field[2] AS year, field[3] AS tagged,
       coalesce(try_cast(regexp_extract(field[4], '^([0-9]{1,4})(\.0)?$', 1) AS INT), 0) AS release_year,
       coalesce(field[5], 'failed lookup') AS result
FROM unquoted
WHERE field[1] IS NOT NULL
UNION ALL
SELECT line_no, false, NULL, NULL, NULL, NULL, NULL FROM unquoted WHERE field[1] IS NULL
