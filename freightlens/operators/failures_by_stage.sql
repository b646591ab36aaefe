-- Stage-failure lines of the 7 days up to the latest console line, by the first stage named.
WITH w AS (SELECT max(logged_at) AS as_of FROM console_logs),
f AS (
    SELECT message FROM console_logs, w
    WHERE logged_at > as_of - INTERVAL 7 DAY AND logged_at <= as_of
      AND contains(lower(message), 'falha na etapa')
)
SELECT CASE WHEN regexp_matches(message, '(?i)(^|[^\pL\pN])hapag([^\pL\pN]|$)') THEN 'hapag'
            WHEN regexp_matches(message, '(?i)(^|[^\pL\pN])maersk([^\pL\pN]|$)') THEN 'maersk'
            WHEN regexp_matches(message, '(?i)(^|[^\pL\pN])comparison([^\pL\pN]|$)') THEN 'comparison'
            WHEN regexp_matches(message, '(?i)(^|[^\pL\pN])upload([^\pL\pN]|$)') THEN 'upload'
            ELSE 'other' END AS stage,
       count(*) AS failures
FROM f GROUP BY 1
