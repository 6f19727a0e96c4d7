-- uses: message_versions AS versions, version_texts AS texts, text_analyses
WITH last_texts AS (SELECT comment_id, arg_max(text, turn) AS raw_text FROM versions GROUP BY ALL)
SELECT comment_id, video_id, sentiment_label, sentiment_score, phrases, raw_text IS NULL AS pending
FROM stored_comments LEFT JOIN last_texts USING (comment_id) LEFT JOIN text_analyses USING (raw_text)
