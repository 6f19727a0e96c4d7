-- uses: cleaned_texts
WITH pieces AS (
    SELECT raw_text, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT raw_text, string_split(cleaned_text, ' ') AS parts FROM cleaned_texts)
), stripped AS (
    SELECT raw_text, place, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS piece
    FROM pieces
), looked_up AS (
    SELECT
        raw_text, place, valence, coalesce(boost, 0) AS boost,
        coalesce(negates, false)::INT AS negates,
        lower(piece) = 'but' AS is_but,
        regexp_matches(piece, '\p{Lu}') AND NOT regexp_matches(piece, '\p{Ll}') AS is_capitals
    FROM stripped LEFT JOIN sentiment_lexicon ON token = lower(piece)
    WHERE piece <> ''
), contributions AS (
    SELECT
        raw_text,
        sign(valence)
        * (abs(valence)
           + CASE WHEN is_capitals AND NOT bool_and(is_capitals) OVER whole THEN 0.733 ELSE 0 END
           + lag(boost, 1, 0) OVER ordered
           + lag(boost, 2, 0) OVER ordered * 0.95
           + lag(boost, 3, 0) OVER ordered * 0.9)
        * pow(-0.74, coalesce(sum(negates) OVER (ordered ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0))
        * (1 + 0.5 * coalesce(sign(place - min(place) FILTER (is_but) OVER whole), 0)) AS amount
    FROM looked_up
    WINDOW whole AS (PARTITION BY raw_text), ordered AS (PARTITION BY raw_text ORDER BY place)
), sums AS (
    SELECT
        raw_text,
        round(coalesce(sum(amount), 0), 9) AS total,
        length(raw_text) - length(replace(raw_text, '!', '')) AS exclamations,
        length(raw_text) - length(replace(raw_text, '?', '')) AS questions
    FROM cleaned_texts LEFT JOIN contributions USING (raw_text)
    GROUP BY raw_text
), emphasised AS (
    SELECT raw_text, total + sign(total) * (
        0.292 * least(exclamations, 4)
        + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END
    ) AS s
    FROM sums
)
SELECT
    raw_text,
    round(s / sqrt(s * s + 15), 4) + 0 AS sentiment_score,
    CASE WHEN sentiment_score >= 0.05 THEN 'positive'
         WHEN sentiment_score <= -0.05 THEN 'negative' ELSE 'neutral' END AS sentiment_label
FROM emphasised
