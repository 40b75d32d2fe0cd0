SELECT doc_id, n_shingles, component_id FROM counted_similarity_links
