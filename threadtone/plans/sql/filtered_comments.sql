-- uses: utc_comments, stored_texts AS texts, text_analyses
SELECT
    comment_id, video_id, category, text, like_count, published_at,
    sentiment_label, sentiment_score, phrases
FROM utc_comments JOIN text_analyses USING (raw_text)
WHERE category = 'teardowns' AND sentiment_label = 'negative'
