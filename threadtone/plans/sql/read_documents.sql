-- uses: document_entries AS records, checked_records
SELECT
    file_name, entry_no, comment_id, video_id, category, author, text, like_count, reply_count,
    published_at, updated_at
FROM checked_records
WHERE reason IS NULL
