-- Header references that are neither settled nor ever failed.
SELECT DISTINCT p.reference
FROM payments p
WHERE p.reference IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM payment_log l WHERE l.reference = p.reference AND l.status = '4')
  AND NOT (EXISTS (SELECT 1 FROM receipts r WHERE r.reference = p.reference)
           AND EXISTS (SELECT 1 FROM payment_log l WHERE l.reference = p.reference AND l.status = '0'))
