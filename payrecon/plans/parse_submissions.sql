-- Typed fields of every raw submission; invalid bodies give NULLs.
WITH s AS (SELECT seq, event_ts, body, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok FROM submissions),
p AS (
    SELECT seq, event_ts, ok,
           CASE WHEN ok THEN body END AS b
    FROM s
)
SELECT seq, event_ts, ok AS valid,
       json_extract_string(b, '$.referency') AS reference,
       json_extract_string(b, '$.paymentOutType') AS out_type,
       json_extract_string(b, '$.paymentNo') AS payment_no,
       json_extract_string(b, '$.vendor') AS vendor,
       json_extract_string(b, '$.account') AS account,
       json_extract_string(b, '$.db') AS db,
       json_extract_string(b, '$.transferType') AS transfer_type,
       json_extract_string(b, '$.clientId') AS client_id,
       json_extract_string(b, '$.action') AS action,
       TRY_CAST(trim(json_extract_string(b, '$.amount')) AS DECIMAL(18,2)) AS amount,
       TRY_CAST(trim(json_extract_string(b, '$.bankCharge')) AS DECIMAL(18,2)) AS bank_charge,
       try_strptime(json_extract_string(b, '$.transDate') || ' ' || json_extract_string(b, '$.transTime'),
                    '%Y-%m-%d %H:%M:%S') AS trans_ts,
       CAST(CASE WHEN json_type(json_extract(b, '$.details')) = 'ARRAY'
                 THEN json_array_length(json_extract(b, '$.details')) ELSE 0 END AS INTEGER) AS details_count,
       TRY_CAST(trim(json_extract_string(b, '$.details[#-1].debitAmount')) AS DECIMAL(18,2)) AS last_debit_amount
FROM p
