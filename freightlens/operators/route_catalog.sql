-- Distinct catalog routes with the first sheet row and the route's import flag.
WITH rows AS (
    SELECT NULLIF(regexp_replace(route_id, '^\s+|\s+$', '', 'g'), '') AS route_id,
           origin, destination, row_no,
           coalesce(CASE WHEN regexp_matches(regexp_replace(import_flag, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$')
                         THEN CAST(regexp_replace(import_flag, '^\s+|\s+$', '', 'g') AS DOUBLE) >= 1 END, false) AS flag
    FROM route_sheet
), flags AS (
    SELECT route_id, bool_or(flag) AS include_import FROM rows WHERE route_id IS NOT NULL GROUP BY route_id
)
SELECT r.route_id, r.origin, r.destination, min(r.row_no) AS pos, any_value(f.include_import) AS include_import
FROM rows r JOIN flags f USING (route_id)
GROUP BY r.route_id, r.origin, r.destination
