-- Waiting payments with their top attempt: greatest action, then greatest id.
WITH attempts AS (
    SELECT DISTINCT reference, coalesce(trx_id, '0') AS trx_id
    FROM payment_log
), classified AS (
    SELECT reference, trx_id,
           CASE WHEN trx_id = '' THEN 'PAYMENT' ELSE 'RESEND_PAYMENT' END AS action
    FROM attempts
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY reference ORDER BY action DESC, trx_id DESC) AS rn
    FROM classified
)
SELECT DISTINCT
    p.reference,
    p.transfer_type,
    strftime(timezone('UTC', p.trans_ts), '%I%M') AS trans_time,
    (epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(p.trans_ts)) / 60000000.0 AS age_minutes,
    p.db,
    r.action,
    p.cutoff,
    p.payment_no,
    p.out_type,
    r.trx_id
FROM payments p
JOIN ranked r ON r.reference = p.reference AND r.rn = 1
WHERE p.interfacing = '0'
