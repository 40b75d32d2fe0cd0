WITH links AS (
    SELECT artist, album,
           CASE WHEN json_type(answer, '$.album.url') = 'VARCHAR'
                THEN json_extract_string(answer, '$.album.url') END AS url
    FROM latest_answers
), pages AS (
    SELECT url, html,
           regexp_extract_all(
               regexp_replace(html, '(?s)<!--.*?(-->|$)', '', 'g'),
               '(?s)<dt (?:"[^"]*"|[^">])*?class="(?:[^"]* )?catalogue-metadata-heading(?: [^"]*)?"'
                   || '(?:"[^"]*"|[^">])*>Release Date</dt>.*?<dd(?:"[^"]*"|[^">])*>([^<]*)', 1)[1] AS found
    FROM album_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1
), dated AS (
    SELECT *, trim(found, ' ' || chr(9) || chr(10) || chr(13)) AS release_text,
           try_cast(regexp_extract(found, '[0-9]{4}') AS INT) AS release_year
    FROM links LEFT JOIN pages USING (url)
)
SELECT artist, album,
       CASE WHEN url IS NULL THEN 'no_url'
            WHEN html IS NULL THEN 'no_page'
            WHEN release_text IS NULL THEN 'no_date'
            WHEN release_year IS NULL THEN 'no_year'
            ELSE 'found' END AS status,
       url, release_text, release_year
FROM dated
