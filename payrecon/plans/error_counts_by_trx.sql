-- End-of-day failures per reference and non-blank transaction id.
SELECT reference, trx_id, count(DISTINCT seq) AS rows
FROM payment_log
WHERE error_code = 'EOD' AND trx_id IS NOT NULL AND trx_id <> ''
GROUP BY reference, trx_id
