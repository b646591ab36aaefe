-- Per maersk capture and currency, the sum of its charges (money text split, maersk dialect).
WITH l AS (
    SELECT DISTINCT ON (capture_id, line_no) l.capture_id, l.line_no, l.amount, l.currency
    FROM charge_lines l JOIN quote_captures q USING (capture_id)
    WHERE q.carrier = 'maersk'
), m AS (
    SELECT capture_id,
           coalesce(NULLIF(regexp_extract(upper(regexp_replace(amount, '^\s+|\s+$', '', 'g')), '^([A-Z]{3})\s', 1), ''),
                    upper(regexp_replace(currency, '^\s+|\s+$', '', 'g'))) AS cur,
           regexp_replace(translate(regexp_extract(amount, '([-\x{2212}\x{2013}]?\d[\d.,\s]*)', 1), '−–', '--'),
                          '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g') AS s
    FROM l
), n AS (
    SELECT *, CASE
        WHEN contains(s, '.') AND contains(s, ',') THEN
            CASE WHEN regexp_matches(s, '\.[^,]*$') THEN replace(s, ',', '') ELSE replace(replace(s, '.', ''), ',', '.') END
        WHEN contains(s, ',') THEN CASE WHEN regexp_matches(s, ',\d{1,2}$') THEN replace(s, ',', '.') ELSE replace(s, ',', '') END
        WHEN contains(s, '.') THEN CASE WHEN regexp_matches(s, '\.\d{1,2}$') THEN s ELSE replace(s, '.', '') END
        ELSE s END AS plain
    FROM m
), p AS (
    SELECT capture_id, cur, CASE WHEN regexp_matches(plain, '^-?(\d+(\.\d*)?|\.\d+)$') THEN CAST(plain AS DECIMAL(20, 6)) END AS amt FROM n
)
SELECT capture_id, cur AS currency, CAST(sum(amt) AS DECIMAL(20, 6)) AS total
FROM p WHERE amt IS NOT NULL AND cur IS NOT NULL AND cur <> ''
GROUP BY capture_id, cur
