-- Typed gateway traffic; invalid bodies give NULL parsed columns.
WITH g AS (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok FROM gateway_events),
p AS (
    SELECT seq, kind, event_ts, ok, reference AS ref_col,
           CASE WHEN ok THEN json_extract_string(body, '$.trxId') END AS trx,
           CASE WHEN ok THEN json_extract_string(body, '$.data.trxId') END AS data_trx,
           CASE WHEN ok THEN json_extract_string(body, '$.customerReffNumber') END AS reff,
           CASE WHEN ok THEN json_extract_string(body, '$.referency') END AS referency,
           CASE WHEN ok THEN json_extract_string(body, '$.resultCode') END AS result_code,
           CASE WHEN ok THEN json_extract_string(body, '$.errorCode') END AS error_code,
           CASE WHEN ok THEN TRY_CAST(trim(json_extract_string(body, '$.valueAmount')) AS DECIMAL(18,2)) END
               AS amount
    FROM g
)
SELECT seq, kind, event_ts, ok AS valid,
       CASE WHEN NOT ok THEN NULL WHEN kind = 'response' THEN data_trx ELSE trx END AS trx_id,
       CASE WHEN NOT ok THEN NULL WHEN kind = 'response' THEN ref_col WHEN kind = 'callback' THEN reff
            WHEN kind = 'close' THEN referency END AS reference,
       result_code,
       CASE WHEN NOT ok THEN NULL WHEN kind = 'response' THEN error_code
            WHEN kind = 'callback' AND result_code <> '1' THEN result_code END AS error_code,
       amount
FROM p
