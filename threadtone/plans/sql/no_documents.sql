SELECT '' AS file_name, NULL::JSON AS document, []::JSON[] AS comments WHERE false
