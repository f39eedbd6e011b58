-- New receipts: per success-callback id not stored, its lowest-seq event.
WITH g AS (SELECT seq, event_ts, body FROM gateway_events WHERE kind = 'callback' AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
c AS (
    SELECT seq, event_ts, json_extract_string(body, '$.trxId') AS trx_id,
           json_extract_string(body, '$.customerReffNumber') AS reference,
           json_extract_string(body, '$.resultCode') AS code,
           TRY_CAST(trim(json_extract_string(body, '$.valueAmount')) AS DECIMAL(18,2)) AS amount
    FROM g
), f AS (
    SELECT *, row_number() OVER (PARTITION BY trx_id ORDER BY seq) AS rn FROM c
    WHERE code = '1' AND trx_id IS NOT NULL AND trx_id <> ''
)
SELECT trx_id, reference, amount, seq AS first_seq, event_ts AS received_ts FROM f
WHERE rn = 1 AND trx_id NOT IN (SELECT trx_id FROM receipts)
