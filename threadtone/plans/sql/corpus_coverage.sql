-- uses: utc_comments
SELECT
    count(*) AS comment_count,
    count(DISTINCT video_id) AS video_count,
    count(DISTINCT category) AS category_count,
    count(DISTINCT author) AS author_count,
    min(published_at) AS first_published,
    max(published_at) AS last_published,
    count(DISTINCT comment_date) AS active_days,
    count(*) - count(published_at) AS undated
FROM utc_comments
