-- Settled receipts (one per id) per tenant and day.
WITH f AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trx_id ORDER BY received_date ASC NULLS LAST,
                   reference ASC NULLS LAST, amount ASC NULLS LAST) AS rn FROM receipts) WHERE rn = 1
), t AS (SELECT reference, min(db) AS db FROM payments GROUP BY reference)
SELECT t.db, f.received_date, count(*) AS settled, CAST(sum(f.amount) AS DECIMAL(28,2)) AS amount
FROM f LEFT JOIN t ON t.reference = f.reference
GROUP BY t.db, f.received_date
