-- uses: catalog_videos, utc_comments
WITH saved AS (
    SELECT file_name[:-6] AS video_id FROM video_documents WHERE ends_with(file_name, '.json')
), videos AS (
    SELECT video_id FROM catalog_videos
    UNION SELECT video_id FROM stored_comments
    UNION SELECT video_id FROM saved
)
SELECT
    video_id,
    list_no IS NOT NULL AS listed,
    watched.category,
    video_id IN (SELECT video_id FROM saved) AS has_file,
    count(comment_id) AS comment_count,
    count(comment_id) FILTER (
        list_no IS NOT NULL AND utc_comments.category IS DISTINCT FROM watched.category
    ) AS other_category,
    max(published_at) AS last_published
FROM videos
LEFT JOIN catalog_videos AS watched USING (video_id)
LEFT JOIN utc_comments USING (video_id)
GROUP BY video_id, list_no, watched.category
