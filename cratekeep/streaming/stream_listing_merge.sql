SELECT path, is_dir, is_hidden, size_bytes, modified, event_id FROM merged_listing
