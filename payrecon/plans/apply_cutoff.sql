-- Fail-mode cut-off changes for the queue at 00:00 UTC: closed channels fail.
WITH q AS (
    SELECT *, row_number() OVER () AS qid FROM (
        SELECT DISTINCT * FROM payments p
        WHERE interfacing = '0'
          AND EXISTS (SELECT 1 FROM payment_log l WHERE l.reference = p.reference))
), w AS (SELECT db, unnest(cutoff_windows) AS w FROM tenants),
state AS (
    SELECT q.qid, q.reference, q.db, q.transfer_type,
           CASE WHEN count(w.w) = 0 THEN NULL
                ELSE NOT bool_or('0000' >= w.w.open_hhmm AND '0000' < w.w.close_hhmm) END AS closed
    FROM q LEFT JOIN w ON w.db = q.db AND w.w.transfer_type = q.transfer_type
    GROUP BY q.qid, q.reference, q.db, q.transfer_type
)
SELECT reference, db, transfer_type, '1' AS new_interfacing, 'N' AS new_success,
       'Y' AS new_cutoff, '4' AS log_status, 'EOD' AS error_code
FROM state WHERE closed
