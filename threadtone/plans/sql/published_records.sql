-- uses: publish_messages, catalog_videos
-- The messages that a fetch sends, numbered in the order in which it comes across them.
SELECT
    row_number() OVER (ORDER BY list_no, page_no, item_no) AS turn,
    msg_value::JSON AS record, video_id, category
FROM publish_messages JOIN catalog_videos USING (video_id)
