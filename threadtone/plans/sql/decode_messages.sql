-- uses: message_records AS records, checked_records
SELECT
    msg_offset, comment_id, video_id, category, author, text, like_count, reply_count,
    published_at, updated_at
FROM checked_records
WHERE reason IS NULL
