-- Log rows per reference and error code; copies sharing a seq once.
SELECT reference, error_code, count(DISTINCT seq) AS rows
FROM payment_log
GROUP BY reference, error_code
