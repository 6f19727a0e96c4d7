-- uses: message_records AS records, checked_records
SELECT msg_offset, msg_key, msg_value, reason FROM checked_records WHERE reason IS NOT NULL
