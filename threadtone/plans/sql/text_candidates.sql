-- uses: cleaned_texts
WITH pieces AS (
    SELECT raw_text, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT raw_text, regexp_extract_all(lower(cleaned_text), '[\p{L}\p{N}_]+|[^ ]') AS parts
        FROM cleaned_texts
    )
), marked AS (
    SELECT
        *,
        NOT regexp_matches(piece, '[\p{L}\p{N}_]') OR piece IN (SELECT word FROM stop_words) AS ends
    FROM pieces
), numbered AS (
    SELECT *, sum(ends::INT) OVER (PARTITION BY raw_text ORDER BY place) AS run_no FROM marked
)
SELECT
    raw_text,
    run_no,
    string_agg(piece, ' ' ORDER BY place) AS phrase,
    count(*) AS word_count,
    CASE WHEN word_count = 1 THEN 'single_word'
         WHEN word_count > 4 THEN 'too_long'
         WHEN regexp_full_match(phrase, 'pretty much|((look|feel|seem|sound)s?|really) like')
             THEN 'filler'
         WHEN length(phrase) < 5 THEN 'too_short'
         WHEN regexp_full_match(phrase, '[\p{Nd} ]+') THEN 'digits' END AS noise
FROM numbered
WHERE NOT ends
GROUP BY raw_text, run_no
