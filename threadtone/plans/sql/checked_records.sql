-- The JSON comments in `records` with typed fields, and the reason to reject each or null.
WITH typed AS (
    SELECT
        *,
        record ->> '$.comment_id' AS comment_id,
        record ->> '$.author' AS author,
        coalesce(record ->> '$.text', '') AS text,
        try_cast(regexp_extract(record ->> '$.like_count', '^-?\d+$') AS INT) AS like_count,
        try_cast(regexp_extract(coalesce(record ->> '$.reply_count', '0'), '^-?\d+$') AS INT)
            AS reply_count,
        try_strptime(
            regexp_extract(record ->> '$.published_at', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'),
            '%Y-%m-%dT%H:%M:%SZ'
        ) AS published_at,
        try_strptime(
            regexp_extract(record ->> '$.updated_at', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'),
            '%Y-%m-%dT%H:%M:%SZ'
        ) AS updated_at
    FROM records
)
SELECT
    *,
    CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
         WHEN video_id IS NULL THEN 'video_id'
         WHEN comment_id IS NULL THEN 'comment_id'
         WHEN author IS NULL THEN 'author'
         WHEN like_count IS NULL THEN 'like_count'
         WHEN reply_count IS NULL THEN 'reply_count'
         WHEN published_at IS NULL THEN 'published_at'
         WHEN updated_at IS NULL AND (record ->> '$.updated_at') IS NOT NULL THEN 'updated_at'
    END AS reason
FROM typed
