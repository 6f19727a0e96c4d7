-- uses: merged_entries AS records, checked_records
SELECT *, row_number() OVER (ORDER BY list_no, entry_no) AS turn
FROM checked_records
WHERE reason IS NULL
