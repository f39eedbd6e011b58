-- Histories of payments settled at least 30 days before the planning date.
WITH l AS (SELECT DISTINCT seq, reference, status, trans_ts FROM payment_log)
SELECT reference, count(*) AS log_rows, min(trans_ts) AS first_ts, max(trans_ts) AS last_ts
FROM l WHERE reference IN (SELECT reference FROM receipts)
GROUP BY reference
HAVING max_by(status, (trans_ts, seq)) = '0' AND max(trans_ts) <= TIMESTAMP '2025-04-01' - INTERVAL 30 DAY
