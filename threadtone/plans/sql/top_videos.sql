-- uses: video_volume
SELECT
    row_number() OVER (ORDER BY comment_count DESC, video_id)::INT AS video_rank,
    video_id, title,
    if(length(title) <= 60, title, regexp_replace(title[:60], ' [^ ]*$', '') || '...') AS short_title,
    category, comment_count, avg_score,
    count(*) OVER () AS total_videos,
    total_videos > 12 AS has_more
FROM video_volume
QUALIFY video_rank <= 12
