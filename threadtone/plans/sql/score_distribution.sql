-- uses: scored_comments
WITH bins AS (
    SELECT bin_no::INT AS bin_no, count(comment_id) AS comment_count
    FROM range(-10, 10) AS every(bin_no)
    LEFT JOIN scored_comments ON bin_no = least(floor(sentiment_score::DECIMAL(9, 4) * 10), 9)
    GROUP BY ALL
)
SELECT
    *,
    100 * comment_count / nullif(sum(comment_count) OVER (), 0) AS share_pct,
    100 * (sum(comment_count) OVER (ORDER BY bin_no) - comment_count)
        / nullif(sum(comment_count) OVER (), 0) AS below_pct
FROM bins
