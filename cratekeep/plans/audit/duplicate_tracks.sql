WITH keyed AS (
    SELECT path, size_bytes, if(duration_s > 0, duration_s, NULL) AS seconds, artist,
           list_transform([tagartist, artist, tagname], lambda text: coalesce(nullif(regexp_replace(
               regexp_replace(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '^the ', ''),
               '[^a-z0-9[:^ascii:]]', '', 'g'), ''), nullif(trim(text, ' '), ''))) AS keys
    FROM catalog_tracks JOIN library_files USING (path)
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY song) AS copies, row_number() OVER best_first AS place,
           first(path) OVER best_first AS best
    FROM (SELECT *, [coalesce(keys[1], keys[2], artist), keys[3]] AS song FROM keyed WHERE keys[3] IS NOT NULL)
    WINDOW best_first AS (PARTITION BY song ORDER BY coalesce(size_bytes, 0) / seconds DESC NULLS LAST, path)
    QUALIFY copies > 1
), unbeaten AS (
    SELECT * FROM ranked r
    WHERE NOT EXISTS (
        SELECT 1 FROM ranked o WHERE o.song = r.song AND abs(o.seconds - r.seconds) <= 2 AND o.place < r.place)
), placed AS (
    SELECT *, coalesce(
        (SELECT min_by(u.path, u.place) FROM unbeaten u WHERE u.song = r.song AND abs(u.seconds - r.seconds) <= 2),
        (SELECT min_by(o.path, o.place) FROM ranked o WHERE o.song = r.song AND o.seconds = r.seconds),
        best) AS best_copy
    FROM ranked r
)
SELECT path, best_copy, copies,
       CASE WHEN place = 1 THEN 'best' WHEN seconds IS NULL THEN 'unknown_length'
            WHEN path = best_copy THEN 'variant' ELSE 'redundant' END AS status,
       size_bytes
FROM placed
