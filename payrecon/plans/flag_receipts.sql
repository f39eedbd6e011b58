-- Receipts with flag '1' on ids named by flag requests.
WITH f AS (
    SELECT DISTINCT json_extract_string(body, '$.trxId') AS trx_id FROM gateway_events
    WHERE kind = 'flag' AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
)
SELECT r.trx_id, r.result_code, r.message, r.error_message, r.debit_account, r.credit_account,
       r.currency, r.amount, r.reference,
       CASE WHEN r.trx_id IN (SELECT trx_id FROM f WHERE trx_id IS NOT NULL) THEN '1' ELSE r.flag END AS flag,
       r.received_date
FROM receipts r
