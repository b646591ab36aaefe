-- Captured carrier lanes mapped to the route ids of matching lane-sheet rows (NULL when none).
WITH lanes AS (
    SELECT DISTINCT carrier, lane_key, origin, destination FROM quote_captures
), sheet AS (
    SELECT carrier AS s_carrier,
           regexp_replace(origin, '^\s+|\s+$', '', 'g') AS s_o,
           regexp_replace(destination, '^\s+|\s+$', '', 'g') AS s_d,
           NULLIF(regexp_replace(route_id, '^\s+|\s+$', '', 'g'), '') AS route_id
    FROM lane_sheet
)
SELECT DISTINCT l.carrier, l.lane_key, l.origin, l.destination, s.route_id
FROM lanes l LEFT JOIN sheet s
  ON l.carrier = s.s_carrier AND s.s_o <> '' AND s.s_d <> ''
 AND regexp_replace(l.origin, '^\s+|\s+$', '', 'g') = s.s_o
 AND regexp_replace(l.destination, '^\s+|\s+$', '', 'g') = s.s_d
