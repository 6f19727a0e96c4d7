SELECT DISTINCT coalesce(text, '') AS raw_text FROM stored_comments
