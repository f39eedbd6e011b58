-- One row per distinct seq with the UTC log date.
SELECT DISTINCT seq, reference, trx_id, status, error_code, amount, trans_ts,
       CAST(timezone('UTC', trans_ts) AS DATE) AS log_date
FROM payment_log
