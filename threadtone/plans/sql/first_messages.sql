-- uses: message_versions AS versions, version_texts AS texts
SELECT
    *,
    text AS raw_text,
    arg_max(like_count, msg_offset) OVER (PARTITION BY comment_id) AS latest_likes
FROM versions
QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY comment_id)
