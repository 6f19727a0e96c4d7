-- uses: unknown_items, video_headers
-- Walks each video's pages one by one; a null ending means that the fetch goes on.
WITH RECURSIVE news AS (
    SELECT video_id, page_no, count(*) AS items FROM unknown_items GROUP BY ALL
), walk AS (
    SELECT
        video_id,
        (SELECT count(*) FROM known_comments WHERE video_id = listed.video_id) AS known_ids,
        0 AS pages_read, 0 AS quiet, 0::BIGINT AS found,
        nullif(coalesce(status, 'error'), 'ok') AS ending
    FROM catalog_videos AS listed LEFT JOIN video_headers USING (video_id)
    UNION ALL
    SELECT
        walk.video_id, known_ids, coalesce(page.page_no, pages_read),
        if(items IS NULL, quiet + 1, 0), found + coalesce(items, 0),
        CASE WHEN page.page_no IS NULL THEN 'error'
             WHEN http_status = 403 THEN 'denied'
             WHEN http_status IS DISTINCT FROM 200 THEN 'error'
             WHEN coalesce(next_page_token, '') = '' THEN 'ok'
             WHEN items IS NULL AND quiet >= 2 AND known_ids > 0 THEN 'early' END
    FROM walk
    LEFT JOIN last_page_attempts AS page
        ON page.video_id = walk.video_id AND page.page_no = pages_read + 1
    LEFT JOIN news ON news.video_id = page.video_id AND news.page_no = page.page_no
    WHERE ending IS NULL
)
SELECT
    video_id, if(ending = 'early', 'ok', ending) AS status, known_ids, pages_read,
    ending = 'early' AS stopped_early, if(status = 'ok', found, 0) AS new_comments
FROM walk
WHERE ending IS NOT NULL
