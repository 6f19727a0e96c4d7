-- uses: text_candidates
WITH uses AS (
    SELECT *, unnest(string_split(phrase, ' ')) AS word
    FROM text_candidates
    WHERE word_count BETWEEN 2 AND 4
), scored AS (
    SELECT DISTINCT raw_text, phrase, round(sum(word_score), 9) AS phrase_score
    FROM (SELECT *, avg(word_count) OVER (PARTITION BY raw_text, word) AS word_score FROM uses)
    WHERE noise IS NULL
    GROUP BY raw_text, run_no, phrase
)
SELECT
    *,
    row_number() OVER (PARTITION BY raw_text ORDER BY phrase_score DESC, phrase DESC)::INT
        AS phrase_rank,
    NOT regexp_full_match(
        phrase,
        'really (cool|good|nice)|thats pretty'
        || '|((look|feel|seem|sound)s?|kinda?|sorta?|really|thats|going|walks) like'
    ) AS is_shown
FROM scored
QUALIFY phrase_rank <= 5
