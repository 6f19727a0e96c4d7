-- Each of the `texts` with its white space normalised.
SELECT
    raw_text,
    trim(regexp_replace(
        raw_text,
        '[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+',
        ' ', 'g'
    ), ' ') AS cleaned_text
FROM texts
