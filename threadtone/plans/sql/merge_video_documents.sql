-- uses: merged_entries
SELECT
    video_id, entry_no, video_title, channel_title, category,
    count(*) OVER (PARTITION BY video_id) AS total_comments,
    record ->> '$.comment_id' AS comment_id,
    record ->> '$.author' AS author,
    record ->> '$.text' AS text,
    record ->> '$.published_at' AS published_at,
    is_new
FROM merged_entries JOIN video_headers USING (video_id)
