WITH rules (rule) AS (
    VALUES ('artist_untagged'), ('artist_both'), ('artist_either'), ('album_name'), ('mixed_discs')
), classes AS (
    SELECT rule, album_path,
           (SELECT count(*) FROM catalog_tracks t WHERE t.album_path = f.album_path) AS tracks,
           min(CASE WHEN action IS NULL THEN 5 WHEN action = 'ignore' THEN 1 WHEN action = 'flag' THEN 3
                    WHEN action = 'skip' THEN 4 ELSE 2 END) AS class
    FROM open_findings f LEFT JOIN accepted_decisions USING (rule, album_path)
    GROUP BY rule, album_path
)
SELECT rule, count(album_path) AS findings,
       count(*) FILTER (class = 1) AS ignored,
       count(*) FILTER (class = 2) AS acted,
       count(*) FILTER (class = 3) AS flagged,
       count(*) FILTER (class = 4) AS skipped,
       count(*) FILTER (class = 5) AS pending,
       coalesce(sum(tracks) FILTER (class = 5), 0)::BIGINT AS pending_tracks
FROM rules LEFT JOIN classes USING (rule)
GROUP BY rule
