-- The newest 50 lines naming 'Pipeline' in the 7 days up to the latest console line.
WITH w AS (SELECT max(logged_at) AS as_of FROM console_logs)
SELECT logged_at, source, seq, message FROM console_logs, w
WHERE logged_at > as_of - INTERVAL 7 DAY AND logged_at <= as_of
  AND regexp_matches(message, '(?i)(^|[^\pL\pN])pipeline([^\pL\pN]|$)')
ORDER BY logged_at DESC, source ASC, seq DESC
LIMIT 50
