-- One row per lane: the capture that sets its status and the one that sets its charges.
WITH c AS (
    SELECT *,
           coalesce(regexp_replace(origin, '^\s+|\s+$', '', 'g'), '') AS o,
           coalesce(regexp_replace(destination, '^\s+|\s+$', '', 'g'), '') AS d,
           regexp_replace(lane_key, '^\s+|\s+$', '', 'g') AS raw,
           lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('success', 'ok') AS ok
    FROM quote_captures
), k AS (
    SELECT *,
           CASE WHEN raw IS NULL OR raw = '' OR starts_with(raw, 'nan-')
                THEN CASE WHEN o <> '' AND d <> '' THEN o || CASE WHEN carrier = 'maersk' THEN '|' ELSE '-' END || d END
                ELSE lane_key END AS lane
    FROM c
)
SELECT carrier, lane AS lane_key,
       CASE WHEN carrier = 'cma' THEN arg_max_null(capture_id, (landed_at, capture_id))
            ELSE arg_max_null(capture_id, (captured_at, -epoch_us(landed_at), -capture_id)) END AS status_capture,
       CASE WHEN carrier = 'cma' THEN arg_max_null(capture_id, (landed_at, capture_id))
            ELSE arg_max_null(capture_id, (captured_at, -epoch_us(landed_at), -capture_id)) FILTER (WHERE ok) END AS charges_capture
FROM k
WHERE lane IS NOT NULL
GROUP BY carrier, lane
