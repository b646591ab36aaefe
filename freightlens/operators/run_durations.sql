-- Each distinct run start of the last 7 days paired with the first finish at or after it.
WITH w AS (SELECT max(logged_at) AS as_of FROM console_logs),
win AS (SELECT l.* FROM console_logs l, w WHERE logged_at > as_of - INTERVAL 7 DAY AND logged_at <= as_of),
starts AS (SELECT DISTINCT source, logged_at FROM win WHERE contains(lower(message), 'pipeline iniciado.')),
fins AS (
    SELECT source, logged_at, CASE WHEN contains(lower(message), 'sucesso') THEN 'success' ELSE 'error' END AS status
    FROM win
    WHERE contains(lower(message), 'pipeline concluido com sucesso.') OR contains(lower(message), 'pipeline encerrado com erro.')
),
paired AS (
    SELECT s.source, s.logged_at AS run_start, min(f.logged_at) AS run_end
    FROM starts s JOIN fins f ON f.source = s.source AND f.logged_at >= s.logged_at
    GROUP BY ALL
)
SELECT p.source, p.run_start, p.run_end,
       (SELECT min(status) FROM fins f WHERE f.source = p.source AND f.logged_at = p.run_end) AS status,
       (floor(epoch(p.run_end) / 60) - floor(epoch(p.run_start) / 60))::BIGINT AS duration_min
FROM paired p
