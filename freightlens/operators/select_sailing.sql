-- Per maersk request: first listed bookable offer on or after the target, else the latest before, else the first undated.
WITH m(abbr, month) AS (
    VALUES ('JAN', 1), ('FEB', 2), ('FEV', 2), ('MAR', 3), ('APR', 4), ('ABR', 4), ('MAY', 5), ('MAI', 5), ('JUN', 6),
           ('JUL', 7), ('AUG', 8), ('AGO', 8), ('SEP', 9), ('SET', 9), ('OCT', 10), ('OUT', 10), ('NOV', 11),
           ('DEC', 12), ('DEZ', 12)
), c AS (
    SELECT capture_id, page, pos, target_at, enabled,
           CASE WHEN regexp_matches(regexp_replace(day_text, '^\s+|\s+$', '', 'g'), '^\d{1,2}$')
                THEN CAST(regexp_replace(day_text, '^\s+|\s+$', '', 'g') AS INT) END AS d,
           m.month
    FROM offer_cards LEFT JOIN m ON m.abbr = upper(regexp_replace(month_text, '^\s+|\s+$', '', 'g'))
    WHERE carrier = 'maersk'
), dated AS (
    SELECT *, CASE WHEN d >= 1 AND month IS NOT NULL AND d <= day(last_day(make_date(year(target_at), month, 1)))
                   THEN make_date(year(target_at), month, d) END AS od0
    FROM c
), shifted AS (
    SELECT *, CASE WHEN trunc((epoch(target_at) - epoch(CAST(od0 AS TIMESTAMP))) / 86400) > 180 THEN CAST(od0 + INTERVAL 12 MONTH AS DATE)
                   WHEN trunc((epoch(CAST(od0 AS TIMESTAMP)) - epoch(target_at)) / 86400) > 180 THEN CAST(od0 - INTERVAL 12 MONTH AS DATE)
                   ELSE od0 END AS offer_date
    FROM dated
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY capture_id
        ORDER BY CASE WHEN offer_date IS NULL THEN 2 WHEN CAST(offer_date AS TIMESTAMP) >= target_at THEN 0 ELSE 1 END,
                 CASE WHEN offer_date IS NOT NULL AND CAST(offer_date AS TIMESTAMP) < target_at THEN -epoch(CAST(offer_date AS TIMESTAMP)) ELSE 0 END,
                 page, pos) AS n
    FROM shifted WHERE coalesce(enabled, false) AND page BETWEEN 1 AND 10
)
SELECT i.capture_id, r.page, r.pos, r.offer_date
FROM (SELECT DISTINCT capture_id FROM c) i LEFT JOIN ranked r ON r.capture_id = i.capture_id AND r.n = 1
