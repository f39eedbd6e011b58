-- Cut-off state per tenant channel in use at 00:00 UTC: NULL unknown,
-- false inside a window [open, close), else true.
WITH k AS (SELECT DISTINCT db, transfer_type FROM payments),
w AS (SELECT db, unnest(cutoff_windows) AS w FROM tenants)
SELECT k.db, k.transfer_type,
       CASE WHEN count(w.w) = 0 THEN NULL
            ELSE NOT bool_or('0000' >= w.w.open_hhmm AND '0000' < w.w.close_hhmm) END AS closed
FROM k LEFT JOIN w ON w.db = k.db AND w.w.transfer_type = k.transfer_type
GROUP BY k.db, k.transfer_type
