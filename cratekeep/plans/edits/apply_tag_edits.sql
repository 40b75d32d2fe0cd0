SELECT path, edits,
       coalesce(array_to_string(list_transform(
           map_entries(tags), lambda e: concat(e.key, '=', array_to_string(e.value, '|'))), ';'), '') AS tags_text,
       coalesce(array_to_string(raw_keys, '|'), '') AS raw_keys_text,
       has_picture
FROM edited_tags
