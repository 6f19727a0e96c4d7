-- uses: fetch_outcomes
WITH reached AS (
    SELECT video_id, comment_id
    FROM unknown_items JOIN fetch_outcomes USING (video_id)
    WHERE page_no BETWEEN 1 AND pages_read
), missed AS (
    SELECT * FROM unknown_items ANTI JOIN reached USING (video_id, comment_id)
)
SELECT
    video_id, pages_read,
    (SELECT count(DISTINCT page_no) FROM comment_pages
     WHERE video_id = stopped.video_id AND page_no > pages_read) AS pages_saved,
    (SELECT count(DISTINCT comment_id) FROM missed
     WHERE video_id = stopped.video_id AND page_no > pages_read) AS missed_comments
FROM fetch_outcomes AS stopped
WHERE stopped_early
