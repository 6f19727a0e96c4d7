-- uses: utc_comments, stored_texts AS texts, text_phrases
SELECT comment_id, phrase_rank, video_id, phrase
FROM utc_comments JOIN text_phrases USING (raw_text)
WHERE is_shown
