-- uses: scored_comments
WITH moments AS (
    SELECT category, count(*) AS n, avg(sentiment_score) AS m, var_samp(sentiment_score) AS v,
           min(sentiment_score) < max(sentiment_score) AS varies
    FROM scored_comments
    GROUP BY category
)
SELECT
    a.category AS category_a,
    b.category AS category_b,
    a.n / b.n AS volume_ratio,
    a.m - b.m AS score_difference,
    if(a.varies OR b.varies, score_difference / sqrt(a.v / a.n + b.v / b.n), NULL) AS t_value,
    coalesce(abs(t_value) > 1.96, false) AS differs
FROM moments AS a JOIN moments AS b ON a.category < b.category
