-- Failure rate and most frequent error per tenant and channel.
WITH p AS (SELECT DISTINCT db, transfer_type, reference FROM payments),
f AS (SELECT DISTINCT seq, reference, error_code FROM payment_log WHERE status = '4'),
counts AS (
    SELECT p.db, p.transfer_type, count(*) AS payments,
           count(*) FILTER (WHERE EXISTS (SELECT 1 FROM f WHERE f.reference = p.reference)) AS failed
    FROM p GROUP BY p.db, p.transfer_type
), codes AS (
    SELECT p.db, p.transfer_type, f.error_code, count(*) AS n
    FROM p JOIN f ON f.reference = p.reference
    WHERE f.error_code IS NOT NULL AND f.error_code <> ''
    GROUP BY p.db, p.transfer_type, f.error_code
), top AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY db, transfer_type
                   ORDER BY n DESC, error_code ASC) AS rn FROM codes) WHERE rn = 1
)
SELECT c.db, c.transfer_type, c.payments, c.failed,
       CAST(c.failed AS DOUBLE) / c.payments AS failure_rate, t.error_code AS top_error
FROM counts c LEFT JOIN top t ON t.db IS NOT DISTINCT FROM c.db
                             AND t.transfer_type IS NOT DISTINCT FROM c.transfer_type
