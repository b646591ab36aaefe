-- Per hapag request: first enabled Spot offer, else first Standard quote, else first enabled card.
WITH c AS (
    SELECT capture_id, page, pos, product, enabled,
           CASE lower(regexp_replace(product, '^\s+|\s+$', '', 'g')) WHEN 'spot' THEN 0 WHEN 'standard quote' THEN 1 ELSE 2 END AS r
    FROM offer_cards WHERE carrier = 'hapag'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY capture_id ORDER BY r, page, pos) AS n FROM c WHERE enabled
)
SELECT i.capture_id, r.page, r.pos, r.product
FROM (SELECT DISTINCT capture_id FROM c) i LEFT JOIN ranked r ON r.capture_id = i.capture_id AND r.n = 1
