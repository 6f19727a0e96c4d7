-- uses: first_messages
SELECT comment_id, msg_offset, video_id, category, author, text, like_count, reply_count, published_at
FROM first_messages ANTI JOIN stored_comments USING (comment_id)
