WITH tracks AS (
    SELECT d.path, d.parent, d.name,
           nullif(trim(tags['album'][1], ' '), '') AS title,
           nullif(regexp_extract(tags['date'][1], '[0-9]{4}'), '') AS year,
           upper(f.suffix[2:]) AS format
    FROM catalog_rejects r
    JOIN library_files d ON d.path = r.path
    JOIN (SELECT path AS folder, unnest([path, parent]) AS top FROM library_files WHERE is_dir) ON top = d.path
    JOIN classified_entries f ON f.parent = folder
    JOIN raw_tags t ON t.path = f.path
    WHERE reason = 'bad_folder_name' AND f.is_audio AND error IS NULL
), voted AS (
    SELECT *, count(title) OVER (PARTITION BY path, title) AS title_votes,
           count(year) OVER (PARTITION BY path, year) AS year_votes,
           count(*) OVER (PARTITION BY path, format) AS format_votes
    FROM tracks
), wanted AS (
    SELECT path, count(*) AS tracks,
           parent || '/'
               || regexp_replace(coalesce(first(title ORDER BY title_votes DESC, title), name),
                                 '[\\/:*?"<>|]', '_', 'g')
               || ' (' || first(year ORDER BY year_votes DESC, year)
               || ') [' || first(format ORDER BY format_votes DESC, format) || ']' AS new_path
    FROM voted
    GROUP BY path, parent, name
    UNION ALL
    SELECT path, 0, NULL FROM catalog_rejects WHERE reason = 'bad_folder_name' AND path NOT IN (SELECT path FROM tracks)
)
SELECT *,
       CASE WHEN tracks = 0 THEN 'no_tracks'
            WHEN new_path IS NULL THEN 'no_year'
            WHEN new_path IN (SELECT path FROM library_files) OR count(*) OVER (PARTITION BY new_path) > 1
                THEN 'collision'
            ELSE 'renamed' END AS status
FROM wanted
