-- Attempts numbered per reference by action, then id.
WITH a AS (
    SELECT DISTINCT reference, coalesce(trx_id, '0') AS trx_id FROM payment_log
), c AS (
    SELECT reference, trx_id,
           CASE WHEN trx_id = '' THEN 'PAYMENT' ELSE 'RESEND_PAYMENT' END AS action FROM a
)
SELECT reference, trx_id, action,
       CAST(row_number() OVER (PARTITION BY reference ORDER BY action, trx_id) AS INTEGER) AS attempt_no
FROM c
