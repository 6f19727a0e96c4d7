SELECT comment_id, category, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+')) AS word
FROM stored_comments
