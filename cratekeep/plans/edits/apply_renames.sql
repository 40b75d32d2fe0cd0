WITH counting AS (
    SELECT path, new_path, substr(new_path, length(parent) + 2) AS new_name
    FROM file_edits JOIN library_files USING (path)
    WHERE op = 'rename' AND starts_with(new_path, parent || '/')
      AND new_name NOT IN ('', name) AND new_name NOT LIKE '%/%'
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY seq DESC) = 1
), applied AS (
    SELECT path AS prefix, new_name
    FROM counting
    WHERE new_path NOT IN (SELECT path FROM library_files)
    QUALIFY count(*) OVER (PARTITION BY new_path) = 1
), segments AS (
    SELECT path, place, parts[place] AS segment, array_to_string(parts[:place], '/') AS prefix
    FROM (SELECT path, string_split(path, '/') AS parts, generate_subscripts(parts, 1) AS place
          FROM library_files)
)
SELECT path, string_agg(coalesce(new_name, segment), '/' ORDER BY place) AS new_path,
       count(new_name)::INT AS renames, path IN (SELECT path FROM raw_tags) AS has_tags
FROM segments LEFT JOIN applied USING (prefix)
GROUP BY path
HAVING renames > 0
