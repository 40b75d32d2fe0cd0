-- The queued tag edits that can be applied, each once.
SELECT DISTINCT * FROM tag_edits
WHERE path IN (SELECT path FROM raw_tags WHERE error IS NULL)
  AND tag_key IS NOT NULL
  AND (op IN ('delete', 'drop_raw') OR op = 'set' AND new_value IS NOT NULL)
