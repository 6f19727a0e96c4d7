SELECT
    make_timestamp(epoch_us(sent_at))::DATE AS sent_date,
    count(*) AS message_count, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes
FROM comment_messages
GROUP BY sent_date
