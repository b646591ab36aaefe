-- Failed attempts by carrier and cause, with the outcome of the lane's next attempt.
WITH c AS (
    SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS s,
           CASE WHEN regexp_replace(lane_key, '^\s+|\s+$', '', 'g') <> '' THEN lane_key END AS lane
    FROM quote_captures
), n AS (
    SELECT *, lead(s IN ('success', 'ok')) OVER (PARTITION BY carrier, lane ORDER BY captured_at, capture_id) AS next_ok,
           split_part(split_part(split_part(
               lower(regexp_extract(coalesce(message, ''), '[^\s][^\r\n]*')),
               'http://', 1), 'https://', 1), 'url=', 1) AS line
    FROM c
)
SELECT carrier,
       trim(regexp_replace(regexp_replace(line, '[0-9]+', '#', 'g'), '\s+', ' ', 'g'), ' |-') AS cause,
       count(*) AS failures,
       count(DISTINCT lane) AS lanes,
       count(*) FILTER (WHERE lane IS NOT NULL AND next_ok IS NOT NULL) AS retried,
       count(*) FILTER (WHERE lane IS NOT NULL AND next_ok) AS recovered,
       min(captured_at) AS first_at,
       max(captured_at) AS last_at
FROM n
WHERE s = 'error'
GROUP BY ALL
