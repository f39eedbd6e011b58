-- Instructions for queued headers with a non-zero status, tenant matched on db and client id.
WITH q AS (
    SELECT DISTINCT * FROM payments p
    WHERE interfacing = '0' AND status IS NOT NULL AND status <> '0'
      AND EXISTS (SELECT 1 FROM payment_log l WHERE l.reference = p.reference)
), best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY reference
            ORDER BY debit_amount DESC NULLS LAST, value_date DESC NULLS LAST,
                     debit_account DESC NULLS LAST, credit_account DESC NULLS LAST) AS rn
        FROM instructions) WHERE rn = 1
)
SELECT q.reference, q.db, q.client_id,
       CASE WHEN EXISTS (SELECT 1 FROM payment_log l WHERE l.reference = q.reference
                         AND (l.trx_id IS NULL OR l.trx_id <> ''))
            THEN 'RESEND_PAYMENT' ELSE 'PAYMENT' END AS action,
       b.debit_account, b.credit_account, b.debit_amount,
       CASE WHEN b.value_date < DATE '2025-04-01' THEN DATE '2025-04-01' ELSE b.value_date END AS value_date,
       '2025-04-01T00:00:00.000Z' AS timestamp
FROM q
JOIN best b ON b.reference = q.reference
JOIN tenants t ON t.db = q.db AND t.client_id = q.client_id
