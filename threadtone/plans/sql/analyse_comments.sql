-- uses: utc_comments, stored_texts AS texts, text_analyses
SELECT comment_id, video_id, cleaned_text, sentiment_label, sentiment_score, phrases
FROM utc_comments JOIN cleaned_texts USING (raw_text) JOIN text_analyses USING (raw_text)
