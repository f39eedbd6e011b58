-- Success callbacks delivered more than once per id.
WITH c AS (
    SELECT event_ts, CASE WHEN json_valid(body) THEN json_extract_string(body, '$.trxId') END AS trx_id,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.customerReffNumber') END AS reference
    FROM gateway_events
    WHERE kind = 'callback'
      AND CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
               THEN json_extract_string(body, '$.resultCode') = '1' ELSE false END
)
SELECT trx_id, count(*) AS events, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       count(DISTINCT reference) AS references
FROM c WHERE trx_id IS NOT NULL AND trx_id <> ''
GROUP BY trx_id HAVING count(*) >= 2
