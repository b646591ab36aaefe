-- Finished runs in the 30 days up to the latest console line and their success percentage.
WITH w AS (SELECT max(logged_at) AS as_of FROM console_logs),
f AS (
    SELECT contains(lower(message), 'sucesso') AS ok FROM console_logs, w
    WHERE logged_at > as_of - INTERVAL 30 DAY AND logged_at <= as_of
      AND (contains(lower(message), 'pipeline concluido com sucesso.') OR contains(lower(message), 'pipeline encerrado com erro.'))
)
SELECT count(*) AS total, count(*) FILTER (WHERE ok) AS success, count(*) FILTER (WHERE NOT ok) AS error,
       coalesce(100.0 * count(*) FILTER (WHERE ok) / NULLIF(count(*), 0), 0)::DOUBLE AS success_rate
FROM f
