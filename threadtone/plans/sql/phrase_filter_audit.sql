-- uses: utc_comments, stored_texts AS texts, text_phrases
SELECT
    coalesce(noise, CASE is_shown WHEN true THEN 'kept' WHEN false THEN 'report_filler' END,
             'beyond_five') AS fate,
    count(DISTINCT (comment_id, phrase)) AS candidates,
    count(DISTINCT phrase) AS distinct_phrases
FROM utc_comments
JOIN text_candidates USING (raw_text)
LEFT JOIN text_phrases USING (raw_text, phrase)
GROUP BY fate
