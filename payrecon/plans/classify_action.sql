-- Attempts with a missing id read as '0'; a blank id is a first payment.
SELECT DISTINCT reference, coalesce(trx_id, '0') AS trx_id,
       CASE WHEN coalesce(trx_id, '0') = '' THEN 'PAYMENT' ELSE 'RESEND_PAYMENT' END AS action
FROM payment_log
