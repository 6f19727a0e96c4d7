-- uses: read_documents
SELECT *, row_number() OVER (ORDER BY file_name, entry_no) AS turn FROM read_documents
