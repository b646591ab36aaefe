-- Import, special and granite flags of every catalog row.
WITH t AS (
    SELECT row_no,
           NULLIF(regexp_replace(route_id, '^\s+|\s+$', '', 'g'), '') AS route_id,
           regexp_replace(import_flag, '^\s+|\s+$', '', 'g') AS imp,
           regexp_replace(special_flag, '^\s+|\s+$', '', 'g') AS spec,
           regexp_replace(granite_flag, '^\s+|\s+$', '', 'g') AS gran,
           regexp_replace(granite_markup, '^\s+|\s+$', '', 'g') AS markup
    FROM route_sheet
)
SELECT row_no, route_id,
       coalesce(CASE WHEN regexp_matches(imp, '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN CAST(imp AS DOUBLE) >= 1 END, false) AS include_import,
       coalesce(spec <> '', false) AS is_special,
       coalesce(gran <> '', false) AS is_granite,
       CASE WHEN regexp_matches(markup, '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN CAST(markup AS DECIMAL(20, 6)) END AS granite_markup
FROM t
