-- uses: fetch_outcomes
SELECT
    video_id, page_no, item_no, comment_id AS msg_key,
    to_json(struct_pack(
        comment_id, video_id, category, author, text, like_count, published_at, reply_count
    ))::VARCHAR AS msg_value
FROM unknown_items JOIN fetch_outcomes USING (video_id)
WHERE page_no BETWEEN 1 AND pages_read
