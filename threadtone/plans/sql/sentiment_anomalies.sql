-- uses: scored_comments
WITH daily AS (
    SELECT category, comment_date, count(*) AS n, count(*) FILTER (sentiment_label = 'negative') AS k
    FROM scored_comments
    WHERE category IS NOT NULL AND comment_date IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT this.*, if(sum(earlier.n) >= 30, sum(earlier.k) / sum(earlier.n), NULL) AS p
    FROM daily AS this
    LEFT JOIN daily AS earlier
        ON earlier.category = this.category
        AND earlier.comment_date BETWEEN this.comment_date - 28 AND this.comment_date - 1
    GROUP BY ALL
)
SELECT
    category, comment_date, n AS comment_count, k AS negative_count, p AS baseline_share,
    if(p > 0 AND p < 1, round((k - n * p) / sqrt(n * p * (1 - p)), 9) + 0, NULL) AS z_value,
    coalesce(n >= 5 AND abs(z_value) > 3, false) AS is_alert
FROM compared
