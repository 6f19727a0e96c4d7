SELECT
    * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at),
    if(json_valid(msg_value), msg_value, NULL)::JSON AS record,
    record ->> '$.video_id' AS video_id,
    record ->> '$.category' AS category
FROM comment_messages
