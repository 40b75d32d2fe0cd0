-- Every track of every open finding, with the finding's rule.
SELECT f.rule, t.* FROM open_findings f JOIN catalog_tracks t ON t.album_path = f.album_path
