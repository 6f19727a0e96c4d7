-- uses: last_page_attempts, catalog_videos
WITH items AS (
    SELECT video_id, page_no, unnest(thread_items) AS item,
           generate_subscripts(thread_items, 1)::INT AS item_no
    FROM last_page_attempts
    WHERE http_status = 200
)
SELECT
    video_id, page_no, item_no, item.id AS comment_id, category,
    item.snippet.top_level_comment.snippet.author_display_name AS author,
    item.snippet.top_level_comment.snippet.text_display AS text,
    item.snippet.top_level_comment.snippet.like_count AS like_count,
    item.snippet.total_reply_count AS reply_count,
    item.snippet.top_level_comment.snippet.published_at AS published_at
FROM items LEFT JOIN catalog_videos USING (video_id)
WHERE item.id IS NOT NULL
