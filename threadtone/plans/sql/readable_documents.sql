WITH objects AS (
    SELECT file_name, if(json_valid(body), body, NULL)::JSON AS document FROM video_documents
)
SELECT file_name, document, coalesce(json_extract(document, '$.comments[*]'), []) AS comments
FROM objects
WHERE json_type(document) = 'OBJECT'
    AND coalesce(json_type(document, '$.comments'), 'NULL') IN ('NULL', 'ARRAY')
    AND len([1 FOR entry IN comments IF json_type(entry) IS DISTINCT FROM 'OBJECT']) = 0
