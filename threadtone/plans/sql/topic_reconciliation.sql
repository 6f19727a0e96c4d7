-- uses: landed_records AS records, checked_records
WITH sightings AS (
    SELECT video_id, comment_id, if(file_name IS NULL, 'topic', 'files') AS source
    FROM checked_records WHERE reason IS NULL
    UNION ALL
    SELECT video_id, comment_id, 'table' FROM stored_comments
), pairs AS (
    SELECT video_id, list(source) AS sources FROM sightings GROUP BY video_id, comment_id
)
SELECT
    video_id,
    'topic' IN sources AS in_topic, 'files' IN sources AS in_files, 'table' IN sources AS in_table,
    count(*) AS comment_count
FROM pairs
GROUP BY ALL
