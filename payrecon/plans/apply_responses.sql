-- Status change per parsable response whose reference has a header.
WITH g AS (
    SELECT seq, reference, body FROM gateway_events
    WHERE kind = 'response' AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), r AS (
    SELECT seq, reference, json_extract_string(body, '$.resultCode') AS result_code,
           coalesce(json_extract_string(body, '$.data.trxId'), '') AS trx_id,
           json_extract_string(body, '$.errorCode') AS error_code
    FROM g WHERE reference IN (SELECT reference FROM payments)
)
SELECT seq, reference, result_code, trx_id,
       CASE result_code WHEN '1' THEN '2' WHEN '0' THEN '4' END AS new_status,
       CASE result_code WHEN '1' THEN 'Y' WHEN '0' THEN 'N' END AS success,
       CASE WHEN result_code = '0' THEN error_code END AS error_code
FROM r
