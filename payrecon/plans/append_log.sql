-- One history row per callback and distinct header of its reference.
WITH c AS (
    SELECT seq, event_ts, json_extract_string(body, '$.customerReffNumber') AS reference,
           json_extract_string(body, '$.resultCode') AS code,
           json_extract_string(body, '$.message') AS message
    FROM gateway_events
    WHERE kind = 'callback' AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), h AS (SELECT DISTINCT * FROM payments)
SELECT c.seq, c.reference, h.out_type, h.payment_no, h.trx_id, h.vendor, h.account, h.amount,
       c.event_ts AS trans_ts, CASE WHEN c.code = '1' THEN '0' ELSE '4' END AS status,
       c.message AS reason, h.bank_charge, h.flag_udo, h.source_account, h.transfer_type,
       h.client_id, CASE WHEN c.code = '1' THEN '' ELSE c.code END AS error_code
FROM c JOIN h ON h.reference = c.reference
