-- Close requests for known references.
WITH g AS (
    SELECT event_ts, body FROM gateway_events
    WHERE kind = 'close' AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
)
SELECT json_extract_string(body, '$.referency') AS reference, min(event_ts) AS first_close_ts,
       count(*) AS close_events
FROM g
WHERE json_extract_string(body, '$.referency') IN (SELECT reference FROM payments)
GROUP BY 1
