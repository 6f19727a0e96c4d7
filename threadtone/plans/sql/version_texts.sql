-- The texts of the stored comments and of the incoming `versions`.
SELECT coalesce(text, '') AS raw_text FROM stored_comments
UNION
SELECT coalesce(text, '') FROM versions
