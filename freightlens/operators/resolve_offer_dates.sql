-- Offer card day and month text as a date near the wanted departure.
WITH m(abbr, month) AS (
    VALUES ('JAN', 1), ('FEB', 2), ('FEV', 2), ('MAR', 3), ('APR', 4), ('ABR', 4), ('MAY', 5), ('MAI', 5), ('JUN', 6),
           ('JUL', 7), ('AUG', 8), ('AGO', 8), ('SEP', 9), ('SET', 9), ('OCT', 10), ('OUT', 10), ('NOV', 11),
           ('DEC', 12), ('DEZ', 12)
), c AS (
    SELECT DISTINCT ON (capture_id, page, pos) capture_id, page, pos, target_at,
           CASE WHEN regexp_matches(regexp_replace(day_text, '^\s+|\s+$', '', 'g'), '^\d{1,2}$')
                THEN CAST(regexp_replace(day_text, '^\s+|\s+$', '', 'g') AS INT) END AS d,
           m.month
    FROM offer_cards LEFT JOIN m ON m.abbr = upper(regexp_replace(month_text, '^\s+|\s+$', '', 'g'))
), dated AS (
    SELECT *, CASE WHEN d >= 1 AND month IS NOT NULL AND d <= day(last_day(make_date(year(target_at), month, 1)))
                   THEN make_date(year(target_at), month, d) END AS od
    FROM c
)
SELECT capture_id, page, pos,
       CASE WHEN trunc((epoch(target_at) - epoch(CAST(od AS TIMESTAMP))) / 86400) > 180 THEN CAST(od + INTERVAL 12 MONTH AS DATE)
            WHEN trunc((epoch(CAST(od AS TIMESTAMP)) - epoch(target_at)) / 86400) > 180 THEN CAST(od - INTERVAL 12 MONTH AS DATE)
            ELSE od END AS offer_date
FROM dated
