-- The twenty references with the most log rows (copies sharing a seq once).
WITH u AS (SELECT DISTINCT seq, reference, trx_id, status FROM payment_log),
r AS (
    SELECT reference, count(*) AS log_rows, count(DISTINCT coalesce(trx_id, '0')) AS attempts,
           count(*) FILTER (WHERE status = '3') AS resends,
           count(*) FILTER (WHERE status = '4') AS failures
    FROM u GROUP BY reference
), t AS (SELECT reference, min(db) AS db FROM payments GROUP BY reference)
SELECT r.reference, t.db, r.log_rows, r.attempts, r.resends, r.failures,
       CAST(r.log_rows AS DOUBLE) / (SELECT count(*) FROM u) AS share,
       CAST(row_number() OVER (ORDER BY r.log_rows DESC, r.reference ASC NULLS LAST) AS INTEGER) AS position
FROM r LEFT JOIN t ON t.reference = r.reference
ORDER BY r.log_rows DESC, r.reference ASC NULLS LAST
LIMIT 20
