-- Success callbacks labelled late when the reference failed earlier.
WITH g AS (SELECT seq, event_ts, body FROM gateway_events WHERE kind = 'callback' AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
c AS (
    SELECT seq, event_ts, coalesce(json_extract_string(body, '$.trxId'), '') AS trx_id,
           json_extract_string(body, '$.customerReffNumber') AS reference,
           json_extract_string(body, '$.resultCode') AS code
    FROM g
)
SELECT s.seq, s.trx_id, s.reference, s.event_ts,
       EXISTS (SELECT 1 FROM payment_log l WHERE l.reference = s.reference AND l.status = '4'
               AND l.trans_ts < s.event_ts)
       OR EXISTS (SELECT 1 FROM c f WHERE f.reference = s.reference AND f.code IS DISTINCT FROM '1'
                  AND f.event_ts < s.event_ts) AS late
FROM c s WHERE s.code = '1'
