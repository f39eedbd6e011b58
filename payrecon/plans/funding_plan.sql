-- Money needed per source account and day.
WITH chosen AS (
  SELECT reference, debit_account, debit_amount, value_date,
         row_number() OVER (PARTITION BY reference ORDER BY debit_amount DESC NULLS LAST, value_date DESC NULLS LAST, debit_account DESC NULLS LAST) AS n
  FROM instructions WHERE reference IN (SELECT reference FROM payments WHERE interfacing = '0')),
days AS (
  SELECT debit_account, greatest(coalesce(value_date, DATE '2025-04-01'), DATE '2025-04-01') AS pay_date,
         count(*) AS payments, sum(coalesce(debit_amount, 0)) AS amount
  FROM chosen WHERE n = 1 GROUP BY 1, 2)
SELECT debit_account, pay_date, payments, CAST(amount AS DECIMAL(28, 2)) AS amount,
       CAST(sum(amount) OVER (PARTITION BY debit_account ORDER BY pay_date) AS DECIMAL(28, 2)) AS cumulative
FROM days
