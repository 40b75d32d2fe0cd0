SELECT album_path, artist, album, tagartist, count(*) AS tracks,
       coalesce(tagartist = artist, false) AS matches_folder
FROM finding_tracks
WHERE rule = 'artist_untagged'
GROUP BY album_path, artist, album, tagartist
