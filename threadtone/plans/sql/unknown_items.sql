-- uses: flatten_pages, known_comments
SELECT * FROM flatten_pages ANTI JOIN known_comments USING (video_id, comment_id)
