-- uses: published_records AS records, checked_records
SELECT * FROM checked_records WHERE reason IS NULL
