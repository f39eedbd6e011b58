-- Acceptances at least 20 minutes old (as of 2025-04-01) of handled, unresolved references.
WITH acc AS (
    SELECT DISTINCT reference, trx_id, trans_ts AS accepted_ts
    FROM payment_log
    WHERE status = '2' AND reference IS NOT NULL
      AND trans_ts <= TIMESTAMPTZ '2025-04-01 00:00:00+00' - INTERVAL 20 MINUTE
)
SELECT a.reference, a.trx_id, a.accepted_ts,
       (epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(a.accepted_ts)) / 60000000.0 AS age_minutes
FROM acc a
WHERE EXISTS (SELECT 1 FROM payments p WHERE p.reference = a.reference AND p.interfacing = '1')
  AND NOT EXISTS (SELECT 1 FROM payment_log l WHERE l.reference = a.reference AND l.status = '4')
  AND NOT (EXISTS (SELECT 1 FROM receipts r WHERE r.reference = a.reference)
           AND EXISTS (SELECT 1 FROM payment_log l WHERE l.reference = a.reference AND l.status = '0'))
