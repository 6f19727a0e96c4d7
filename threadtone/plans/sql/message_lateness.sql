-- uses: message_records AS records, checked_records
WITH messages AS (
    SELECT
        sent_at::DATE AS sent_date,
        row_number() OVER (PARTITION BY comment_id ORDER BY msg_offset) > 1 AS is_repeat,
        published_at < max(published_at) OVER (ORDER BY msg_offset) - INTERVAL 168 HOURS AS is_late,
        (epoch_us(sent_at) - epoch_us(published_at)) / 1000000 AS delay
    FROM checked_records
    WHERE reason IS NULL
)
SELECT
    sent_date, count(*) AS message_count,
    count(*) FILTER (is_repeat) AS repeat_count, count(*) FILTER (is_late) AS late_count,
    median(delay) AS median_delay, max(delay) AS max_delay
FROM messages
GROUP BY sent_date
