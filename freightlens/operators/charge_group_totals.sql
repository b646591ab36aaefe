-- Per hapag capture and group, the 20-foot subtotal; mixed currencies give NULL and MULTI.
WITH l AS (
    SELECT DISTINCT ON (capture_id, line_no) l.capture_id, l.line_no, l.charge_group, l.currency, l.amount
    FROM charge_lines l JOIN quote_captures q USING (capture_id)
    WHERE q.carrier = 'hapag' AND l.size = '20STD'
), t AS (
    SELECT *, regexp_replace(amount, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g') AS s FROM l
), n AS (
    SELECT *, CASE
        WHEN contains(s, '.') AND contains(s, ',') THEN
            CASE WHEN regexp_matches(s, '\.[^,]*$') THEN replace(s, ',', '') ELSE replace(replace(s, '.', ''), ',', '.') END
        WHEN contains(s, ',') THEN CASE WHEN regexp_matches(s, ',\d{1,2}$') THEN replace(s, ',', '.') ELSE replace(s, ',', '') END
        WHEN contains(s, '.') THEN CASE WHEN regexp_matches(s, '\.\d{3}$') THEN replace(s, '.', '') ELSE s END
        ELSE s END AS plain
    FROM t
), p AS (
    SELECT capture_id, charge_group, line_no, currency,
           CASE WHEN regexp_matches(plain, '^-?(\d+(\.\d*)?|\.\d+)$') THEN CAST(plain AS DECIMAL(20, 6)) END AS amt,
           CASE WHEN regexp_replace(currency, '^\s+|\s+$', '', 'g') <> '' THEN currency END AS cur
    FROM n
), firsts AS (
    SELECT capture_id, charge_group, arg_min_null(currency, line_no) AS first_raw, arg_min_null(cur, line_no) AS first_cur
    FROM p WHERE amt IS NOT NULL GROUP BY ALL
), agg AS (
    SELECT p.capture_id, p.charge_group, sum(amt) AS s, count(amt) AS n,
           bool_or(amt IS NOT NULL AND cur IS NOT NULL AND f.first_cur IS NOT NULL AND cur <> f.first_cur) AS multi,
           any_value(f.first_raw) AS first_raw
    FROM p LEFT JOIN firsts f ON f.capture_id = p.capture_id AND f.charge_group IS NOT DISTINCT FROM p.charge_group
    GROUP BY ALL
)
SELECT capture_id, charge_group,
       CASE WHEN coalesce(multi, false) THEN NULL ELSE CAST(s AS DECIMAL(20, 6)) END AS total,
       CASE WHEN coalesce(multi, false) THEN 'MULTI' WHEN n > 0 THEN first_raw END AS currency
FROM agg
