-- uses: report_phrases
WITH weekly AS (
    SELECT date_trunc('week', comment_date)::DATE AS week_start, phrase, count(*) AS comment_count
    FROM report_phrases JOIN utc_comments USING (comment_id)
    WHERE comment_date IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT this.*, coalesce(earlier.comment_count, 0) AS previous_count,
           this.comment_count - previous_count AS gain
    FROM weekly AS this
    LEFT JOIN weekly AS earlier
        ON earlier.phrase = this.phrase AND earlier.week_start = this.week_start - 7
)
SELECT
    week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, phrase)::INT AS phrase_rank,
    phrase, comment_count, previous_count, gain
FROM compared
WHERE gain > 0
QUALIFY phrase_rank <= 10
