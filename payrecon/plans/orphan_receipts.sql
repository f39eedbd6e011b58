-- Receipts without a header or without a paid log row.
WITH x AS (
    SELECT DISTINCT r.trx_id, r.reference,
           EXISTS (SELECT 1 FROM payments p WHERE p.reference = r.reference) AS has_header,
           EXISTS (SELECT 1 FROM payment_log l WHERE l.reference = r.reference AND l.status = '0')
               AS has_paid_log
    FROM receipts r
)
SELECT * FROM x WHERE NOT has_header OR NOT has_paid_log
