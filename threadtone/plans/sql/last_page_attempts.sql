SELECT * FROM comment_pages
QUALIFY response_id = max(response_id) OVER (PARTITION BY video_id, page_no)
