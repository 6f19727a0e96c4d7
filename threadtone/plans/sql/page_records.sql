-- uses: flatten_pages
SELECT video_id, response_id, item_no, to_json(item) AS record
FROM flatten_pages AS item JOIN last_page_attempts USING (video_id, page_no)
