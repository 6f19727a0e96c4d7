-- uses: report_phrases, scored_comments
SELECT category, sentiment_label, unnest(string_split(phrase, ' ')) AS word
FROM report_phrases JOIN scored_comments USING (comment_id)
