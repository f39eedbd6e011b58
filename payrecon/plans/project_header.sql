-- Header rows with initial flags from admissible submissions.
WITH s AS (SELECT seq, body, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok FROM submissions),
v AS (SELECT seq, body FROM s WHERE ok),
h AS (
    SELECT seq,
           json_extract_string(body, '$.referency') AS reference,
           json_extract_string(body, '$.paymentOutType') AS out_type,
           json_extract_string(body, '$.paymentNo') AS payment_no,
           coalesce(json_extract_string(body, '$.trxId'), '') AS trx_id,
           json_extract_string(body, '$.vendor') AS vendor,
           json_extract_string(body, '$.account') AS account,
           TRY_CAST(trim(json_extract_string(body, '$.amount')) AS DECIMAL(18,2)) AS amount,
           try_strptime(json_extract_string(body, '$.transDate') || ' ' || json_extract_string(body, '$.transTime'),
                        '%Y-%m-%d %H:%M:%S') AS trans_ts,
           json_extract_string(body, '$.status') AS status,
           json_extract_string(body, '$.reason') AS reason,
           TRY_CAST(trim(json_extract_string(body, '$.bankCharge')) AS DECIMAL(18,2)) AS bank_charge,
           json_extract_string(body, '$.flagUdo') AS flag_udo,
           json_extract_string(body, '$.sourceAccount') AS source_account,
           json_extract_string(body, '$.transferType') AS transfer_type,
           json_extract_string(body, '$.clientId') AS client_id,
           json_extract_string(body, '$.db') AS db,
           '0' AS interfacing, '' AS success,
           json_extract_string(body, '$.chargingModelId') AS charging_model_id,
           json_extract_string(body, '$.action') AS action,
           0 AS resend_count, 'N' AS cutoff
    FROM v
)
SELECT * FROM h WHERE reference IS NOT NULL AND reference <> ''
