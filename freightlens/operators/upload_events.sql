-- Successful price-list upload lines of the 7 days up to the latest console line.
WITH w AS (SELECT max(logged_at) AS as_of FROM console_logs)
SELECT logged_at, message FROM console_logs, w
WHERE logged_at > as_of - INTERVAL 7 DAY AND logged_at <= as_of
  AND contains(lower(message), '[sharepoint] upload concluido com sucesso')
ORDER BY logged_at DESC
