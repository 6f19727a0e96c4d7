WITH calls AS (
    SELECT fetched_at, video_id, page_no, http_status, len(thread_items) AS items FROM comment_pages
    UNION ALL
    SELECT fetched_at, video_id, NULL, http_status, 0 FROM video_responses
), dated AS (
    SELECT *, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date,
           row_number() OVER (PARTITION BY fetch_date, video_id, page_no) AS attempt
    FROM calls
)
SELECT
    fetch_date,
    count(*) AS requests,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_requests,
    count(*) FILTER (attempt > 1) AS repeated_requests,
    coalesce(sum(items) FILTER (http_status = 200), 0)::BIGINT AS comments_received,
    100 * count(*) / 10000 AS quota_pct
FROM dated
GROUP BY fetch_date
