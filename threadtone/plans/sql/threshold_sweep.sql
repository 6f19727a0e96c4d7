-- uses: judged_comments
WITH relabelled AS (
    SELECT
        hundredths::INT AS hundredths,
        verdict = CASE WHEN sentiment_score::DECIMAL(9, 4) * 100 >= hundredths THEN 'positive'
                       WHEN sentiment_score::DECIMAL(9, 4) * 100 <= -hundredths THEN 'negative'
                       ELSE 'neutral' END AS agrees
    FROM range(1, 51) AS every(hundredths) LEFT JOIN judged_comments ON true
)
SELECT
    hundredths,
    count(*) FILTER (agrees) AS agreeing,
    100 * avg(agrees::INT) AS agreement_pct,
    row_number() OVER (ORDER BY agreeing DESC, hundredths) = 1 AS is_best
FROM relabelled
GROUP BY hundredths
