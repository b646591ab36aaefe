-- Daily run health over the whole log.
WITH starts AS (SELECT DISTINCT source, logged_at FROM console_logs WHERE contains(lower(message), 'pipeline iniciado.')),
fins AS (
    SELECT source, logged_at, CASE WHEN contains(lower(message), 'sucesso') THEN 'success' ELSE 'error' END AS status
    FROM console_logs
    WHERE contains(lower(message), 'pipeline concluido com sucesso.') OR contains(lower(message), 'pipeline encerrado com erro.')
),
paired AS (
    SELECT s.source, s.logged_at AS run_start, min(f.logged_at) AS run_end
    FROM starts s JOIN fins f ON f.source = s.source AND f.logged_at >= s.logged_at
    GROUP BY ALL
),
runs AS (
    SELECT p.*, (SELECT min(status) FROM fins f WHERE f.source = p.source AND f.logged_at = p.run_end) AS status,
           (floor(epoch(p.run_end) / 60) - floor(epoch(p.run_start) / 60))::BIGINT AS duration_min
    FROM paired p
),
marked AS (
    SELECT *, CAST(run_start AS DATE) AS day,
           status = 'error' AND coalesce(lag(status) OVER (PARTITION BY source ORDER BY run_start) = 'error', false) AS repeat_failure
    FROM runs
)
SELECT day, count(*) AS runs,
       (100.0 * count(*) FILTER (WHERE status = 'success') / count(*))::DOUBLE AS success_rate,
       avg(duration_min)::DOUBLE AS avg_min,
       quantile_cont(duration_min, 0.95)::DOUBLE AS p95_min,
       count(*) FILTER (WHERE duration_min > 300) AS long_runs,
       count(*) FILTER (WHERE repeat_failure) AS repeat_failures
FROM marked GROUP BY day
