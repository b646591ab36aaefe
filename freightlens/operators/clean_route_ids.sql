-- Every sheet row with its raw and join-ready route id.
SELECT 'route_sheet' AS sheet, row_no, route_id AS route_id_raw, NULLIF(regexp_replace(route_id, '^\s+|\s+$', '', 'g'), '') AS route_id FROM route_sheet
UNION ALL
SELECT 'lane_sheet', row_no, route_id, NULLIF(regexp_replace(route_id, '^\s+|\s+$', '', 'g'), '') FROM lane_sheet
UNION ALL
SELECT 'rate_sheet', row_no, route_id, NULLIF(regexp_replace(route_id, '^\s+|\s+$', '', 'g'), '') FROM rate_sheet
