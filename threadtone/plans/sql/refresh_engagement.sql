-- uses: page_records AS records, checked_records
WITH seen AS (
    SELECT * FROM checked_records
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY response_id DESC, item_no DESC) = 1
)
SELECT
    comment_id, kept.video_id, seen.like_count, seen.reply_count,
    seen.like_count::BIGINT - kept.like_count AS like_gain,
    seen.reply_count::BIGINT - kept.reply_count AS reply_gain
FROM stored_comments AS kept JOIN seen USING (comment_id)
WHERE like_gain IS DISTINCT FROM 0 OR reply_gain IS DISTINCT FROM 0
