-- uses: scored_comments
SELECT comment_id, sentiment_score, sentiment_label FROM scored_comments
