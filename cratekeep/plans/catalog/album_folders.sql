-- The well-named folders of each artist, cut into title, year, format and what trails them.
WITH parsed AS (
    SELECT f.path, f.parent, a.name AS artist,
           regexp_extract(f.name, '(?s)(.+) \((.+)\) \[(.+)\](.*)', ['title', 'year', 'format', 'tail']) AS part
    FROM library_files f JOIN artist_folders a ON f.parent = a.path
    WHERE f.is_dir
)
SELECT path AS folder_path, parent AS artist_path, artist, part.title, part.year, part.format, part.tail,
       path IN (SELECT parent FROM classified_entries WHERE is_audio) AS has_audio
FROM parsed
WHERE part.title <> ''
