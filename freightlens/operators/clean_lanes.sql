-- Trimmed carrier lanes with their key; blank maersk lanes kept as invalid, others dropped.
WITH t AS (
    SELECT row_no, carrier, NULLIF(regexp_replace(route_id, '^\s+|\s+$', '', 'g'), '') AS route_id,
           coalesce(regexp_replace(origin, '^\s+|\s+$', '', 'g'), '') AS origin,
           coalesce(regexp_replace(destination, '^\s+|\s+$', '', 'g'), '') AS destination
    FROM lane_sheet
)
SELECT row_no, carrier, route_id, origin, destination,
       CASE WHEN origin <> '' AND destination <> '' THEN origin || CASE WHEN carrier = 'maersk' THEN '|' ELSE '-' END || destination END AS lane_key,
       origin <> '' AND destination <> '' AS valid,
       CASE WHEN NOT (origin <> '' AND destination <> '') THEN 'blank lane' END AS reason
FROM t
WHERE (origin <> '' AND destination <> '') OR carrier = 'maersk'
