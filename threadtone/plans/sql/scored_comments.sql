-- uses: utc_comments, stored_texts AS texts, text_scores
SELECT * FROM utc_comments JOIN text_scores USING (raw_text)
