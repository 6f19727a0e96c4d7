-- uses: scored_comments
SELECT
    category, sentiment_label,
    row_number() OVER (
        PARTITION BY category, sentiment_label ORDER BY like_count DESC NULLS LAST, comment_id
    )::INT AS quote_rank,
    comment_id, video_id, cleaned_text, like_count, sentiment_score
FROM scored_comments JOIN cleaned_texts USING (raw_text)
WHERE category IS NOT NULL AND cleaned_text <> ''
QUALIFY quote_rank <= 3
