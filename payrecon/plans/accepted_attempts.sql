-- Accepted rows grouped by reference, id and time; copies sharing a seq once.
SELECT reference, trx_id, trans_ts, max(status) AS max_status, count(DISTINCT seq) AS rows
FROM payment_log
WHERE status = '2'
GROUP BY reference, trx_id, trans_ts
