-- uses: scored_comments, spam_filter, language_exclusion
SELECT
    scored_comments.*, is_spam, excluded,
    coalesce(comment_date NOT BETWEEN DATE '2025-07-01' AND DATE '2025-11-30', true) AS off_period
FROM scored_comments
JOIN language_exclusion USING (video_id)
JOIN spam_filter USING (comment_id)
