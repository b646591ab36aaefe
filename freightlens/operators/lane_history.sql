-- Per carrier lane: attempts, successes, last status, last attempt and last success time.
WITH c AS (
    SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS s
    FROM quote_captures
    WHERE regexp_replace(lane_key, '^\s+|\s+$', '', 'g') <> ''
)
SELECT carrier, lane_key,
       count(*) AS attempts,
       count(*) FILTER (WHERE s IN ('success', 'ok')) AS successes,
       arg_max_null(CASE WHEN s IN ('success', 'ok') THEN 'success' WHEN s = 'no_quote' THEN 'no_quote' ELSE 'error' END,
               (captured_at, capture_id)) AS last_status,
       max(captured_at) AS last_attempt_at,
       max(captured_at) FILTER (WHERE s IN ('success', 'ok')) AS last_success_at
FROM c
GROUP BY carrier, lane_key
