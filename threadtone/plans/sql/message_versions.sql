-- uses: decode_messages
SELECT *, msg_offset AS turn FROM decode_messages
