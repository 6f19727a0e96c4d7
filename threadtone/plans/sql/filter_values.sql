-- uses: scored_comments
WITH choices AS (
    SELECT 'category' AS filter_name, category AS choice FROM scored_comments
    UNION SELECT 'sentiment', sentiment_label FROM scored_comments
    UNION VALUES ('category', 'All'), ('sentiment', 'All')
)
SELECT
    filter_name,
    row_number() OVER (PARTITION BY filter_name ORDER BY choice <> 'All', choice)::INT - 1
        AS choice_no,
    choice
FROM choices
WHERE choice IS NOT NULL
