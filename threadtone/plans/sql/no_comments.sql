-- uses: utc_comments
SELECT * FROM utc_comments WHERE false
