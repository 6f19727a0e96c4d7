-- uses: utc_comments, stored_texts AS texts, text_phrases
SELECT comment_id, phrase_rank, phrase, phrase_score
FROM utc_comments JOIN text_phrases USING (raw_text)
