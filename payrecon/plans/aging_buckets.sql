-- Waiting payments per tenant and age bucket as of 2025-04-01.
WITH w AS (
    SELECT db, amount, epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(trans_ts) AS age
    FROM payments WHERE interfacing = '0' AND trans_ts IS NOT NULL
)
SELECT db, CASE WHEN age < 0 THEN 'future' WHEN age < 3600000000 THEN '<1h'
                WHEN age < 86400000000 THEN '1h-1d' WHEN age < 604800000000 THEN '1d-7d'
                ELSE '>=7d' END AS bucket,
       count(*) AS payments, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM w GROUP BY 1, 2
