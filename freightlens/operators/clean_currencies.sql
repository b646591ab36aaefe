-- Each distinct currency cell with its loose (first three letters in a row) and strict
-- (first three-letter word) code.
WITH t AS (
    SELECT DISTINCT text FROM (
        SELECT currency AS text FROM charge_lines UNION ALL SELECT total_currency FROM quote_captures
    ) WHERE text IS NOT NULL
)
SELECT text,
       NULLIF(regexp_extract(upper(text), '([A-Z]{3})', 1), '') AS loose,
       NULLIF(regexp_extract(upper(text), '(^|[^\pL])([A-Z]{3})([^\pL]|$)', 2), '') AS strict
FROM t
