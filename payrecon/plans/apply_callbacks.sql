-- Outcome of every parsable callback.
WITH c AS (
    SELECT seq, coalesce(json_extract_string(body, '$.trxId'), '') AS trx_id,
           json_extract_string(body, '$.customerReffNumber') AS reference,
           json_extract_string(body, '$.resultCode') AS result_code,
           TRY_CAST(trim(json_extract_string(body, '$.valueAmount')) AS DECIMAL(18,2)) AS amount
    FROM gateway_events
    WHERE kind = 'callback' AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
)
SELECT seq, trx_id, reference, result_code, amount,
       EXISTS (SELECT 1 FROM payments p WHERE p.reference = c.reference) AS has_header,
       CASE WHEN result_code = '1' AND NOT EXISTS (SELECT 1 FROM receipts r WHERE r.trx_id = c.trx_id)
                 AND NOT EXISTS (SELECT 1 FROM c c2 WHERE c2.result_code = '1' AND c2.trx_id = c.trx_id
                                 AND c2.seq < c.seq) THEN 'receipt'
            WHEN result_code = '1' THEN 'repeat' ELSE 'failed' END AS outcome
FROM c
