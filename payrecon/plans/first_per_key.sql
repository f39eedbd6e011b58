-- Earliest receipt per transaction id (then smallest reference, then amount; NULLs last).
SELECT trx_id, reference, amount, received_date, rows FROM (
    SELECT *, row_number() OVER (PARTITION BY trx_id ORDER BY received_date ASC NULLS LAST,
                                 reference ASC NULLS LAST, amount ASC NULLS LAST) AS rn,
              count(*) OVER (PARTITION BY trx_id) AS rows
    FROM receipts) WHERE rn = 1
