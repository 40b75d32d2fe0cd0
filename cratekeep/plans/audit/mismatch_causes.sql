WITH compared AS (
    SELECT album_path, 'artist' AS tag_key, tagartist AS tag_value, artist AS folder_value FROM catalog_tracks
    UNION ALL SELECT album_path, 'albumartist', tagalbumartist, artist FROM catalog_tracks
    UNION ALL SELECT album_path, 'album', tagalbum, album FROM catalog_tracks
)
SELECT album_path, tag_key, tag_value, folder_value, count(*) AS tracks,
       CASE WHEN regexp_replace(tag_value, '[\\/:*?"<>|]', '_', 'g') = folder_value THEN 'dirchar'
            WHEN replace(tag_value, ' ', '') = replace(folder_value, ' ', '') THEN 'spacing'
            WHEN lower(tag_value) = lower(folder_value) THEN 'case'
            WHEN starts_with(tag_value, folder_value) THEN 'extra'
            WHEN tag_value <> '' AND starts_with(folder_value, tag_value) THEN 'shorter'
            ELSE 'other' END AS cause
FROM compared
WHERE tag_value <> folder_value
GROUP BY album_path, tag_key, tag_value, folder_value
