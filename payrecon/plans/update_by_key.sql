-- Headers after the latest decisive response per reference.
WITH r AS (
    SELECT reference, json_extract_string(body, '$.resultCode') AS code,
           json_extract_string(body, '$.data.trxId') AS trx_id, seq
    FROM gateway_events
    WHERE kind = 'response' AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
      AND json_extract_string(body, '$.resultCode') IN ('1', '0')
), last AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reference ORDER BY seq DESC) AS rn FROM r)
    WHERE rn = 1
)
SELECT p.reference, p.db, p.amount,
       CASE WHEN l.code = '1' THEN l.trx_id ELSE p.trx_id END AS trx_id,
       CASE WHEN l.code IS NOT NULL THEN '1' ELSE p.interfacing END AS interfacing,
       CASE WHEN l.code = '1' THEN 'Y' WHEN l.code = '0' THEN 'N' ELSE p.success END AS success
FROM payments p LEFT JOIN last l ON l.reference = p.reference
