-- uses: clean_text
SELECT
    comment_id, video_id,
    regexp_matches(lower(cleaned_text), 'https?://|www\.') AS has_link,
    author IS NOT NULL AND length(lower(cleaned_text)) >= 20
        AND count(*) OVER (PARTITION BY author, lower(cleaned_text)) >= 3 AS is_repeat,
    has_link OR is_repeat AS is_spam
FROM stored_comments JOIN clean_text USING (comment_id)
