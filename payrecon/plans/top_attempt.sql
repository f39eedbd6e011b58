-- Highest attempt per reference and the number of distinct attempts.
WITH a AS (
    SELECT DISTINCT reference, coalesce(trx_id, '0') AS trx_id FROM payment_log
), c AS (
    SELECT reference, trx_id,
           CASE WHEN trx_id = '' THEN 'PAYMENT' ELSE 'RESEND_PAYMENT' END AS action,
           row_number() OVER (PARTITION BY reference ORDER BY
               CASE WHEN trx_id = '' THEN 'PAYMENT' ELSE 'RESEND_PAYMENT' END DESC, trx_id DESC) AS rn,
           count(*) OVER (PARTITION BY reference) AS attempts
    FROM a
)
SELECT reference, trx_id, action, attempts FROM c WHERE rn = 1
