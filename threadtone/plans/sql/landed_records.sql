-- uses: document_entries, message_records
SELECT * FROM document_entries UNION ALL BY NAME SELECT * FROM message_records
