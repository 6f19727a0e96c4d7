-- uses: utc_comments, stored_texts AS texts, cleaned_texts
SELECT comment_id, cleaned_text FROM utc_comments JOIN cleaned_texts USING (raw_text)
