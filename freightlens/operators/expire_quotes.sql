-- Per lane: its latest success time and whether it is over 48 hours old at the morning run
-- after the latest capture (04:00 São Paulo wall time).
WITH a AS (SELECT CAST(CAST(max(captured_at) AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL 4 HOUR AS as_of FROM quote_captures),
l AS (
    SELECT carrier, lane_key,
           max(captured_at) FILTER (WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('success', 'ok')) AS quoted_at
    FROM quote_captures
    WHERE regexp_replace(lane_key, '^\s+|\s+$', '', 'g') <> ''
    GROUP BY ALL
)
SELECT carrier, lane_key, quoted_at, coalesce(quoted_at < as_of - INTERVAL 48 HOUR, false) AS expired FROM l, a
