-- uses: scored_comments
SELECT
    row_number() OVER (ORDER BY sha256(comment_id))::INT AS sample_no,
    comment_id, video_id, text, sentiment_label
FROM scored_comments
QUALIFY sample_no <= 500
