-- Attempt messages without URLs, url= tokens and edge clutter.
SELECT capture_id,
       regexp_replace(
           regexp_replace(
               regexp_replace(message, '(?i)(https?://|\burl=)\S*', '', 'g'),
               '\s+', ' ', 'g'),
           '^[ |\-]+|[ |\-]+$', '', 'g') AS message
FROM quote_captures
WHERE message IS NOT NULL
