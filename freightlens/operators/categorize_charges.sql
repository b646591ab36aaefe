-- Category of every distinct charge line by the most specific matching rule; dthc wins ties and wins over group rules.
WITH lines AS (
    SELECT DISTINCT ON (l.capture_id, l.line_no) l.capture_id, l.line_no, l.charge_group, l.charge_name, l.size, l.currency, q.carrier
    FROM charge_lines l JOIN quote_captures q USING (capture_id)
), rules AS (
    SELECT DISTINCT carrier, charge_group, charge_name, size, currency, category FROM charge_rules
), matched AS (
    SELECT l.capture_id, l.line_no, r.category, r.charge_group IS NOT NULL AS by_group,
           (r.charge_group IS NOT NULL)::INT + (r.charge_name IS NOT NULL)::INT + (r.size IS NOT NULL)::INT + (r.currency IS NOT NULL)::INT AS spec
    FROM lines l JOIN rules r
      ON r.carrier = l.carrier
     AND (r.charge_group IS NULL OR r.charge_group = l.charge_group)
     AND (r.charge_name IS NULL OR r.charge_name = l.charge_name)
     AND (r.size IS NULL OR r.size = l.size)
     AND (r.currency IS NULL OR r.currency = l.currency)
), best AS (
    SELECT capture_id, line_no,
           CASE WHEN bool_or(category = 'dthc') AND bool_or(by_group) THEN 'dthc'
                ELSE arg_max(category, (spec, category = 'dthc')) END AS category
    FROM matched GROUP BY ALL
)
SELECT l.capture_id, l.line_no, b.category, coalesce(b.category = 'dthc', false) AS is_dthc
FROM lines l LEFT JOIN best b USING (capture_id, line_no)
