-- uses: fetch_outcomes
SELECT unknown_items.*
FROM unknown_items JOIN fetch_outcomes USING (video_id)
WHERE status = 'ok' AND page_no BETWEEN 1 AND pages_read
