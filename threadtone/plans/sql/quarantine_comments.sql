-- uses: document_entries AS records, checked_records
SELECT file_name, entry_no, comment_id, reason FROM checked_records WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, 0, NULL, 'unreadable'
FROM video_documents ANTI JOIN readable_documents USING (file_name)
