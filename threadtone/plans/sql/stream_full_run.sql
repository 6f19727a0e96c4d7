-- uses: utc_comments AS base, published_versions AS versions, upserted_comments, text_analyses
SELECT
    * EXCLUDE (origin, raw_text),
    (SELECT count(*) FROM versions WHERE comment_id = upserted_comments.comment_id) AS message_count
FROM upserted_comments JOIN text_analyses ON raw_text = coalesce(text, '')
