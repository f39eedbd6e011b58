-- Hourly cut-off state per tenant channel with waiting payments.
WITH k AS (SELECT db, transfer_type, count(*) AS waiting FROM payments WHERE interfacing = '0'
           GROUP BY db, transfer_type),
h AS (SELECT k.*, hour, lpad(CAST(hour AS VARCHAR), 2, '0') || '00' AS hhmm
      FROM k, range(0, 24) t(hour)),
w AS (SELECT db, unnest(cutoff_windows) AS w FROM tenants)
SELECT h.db, h.transfer_type, CAST(h.hour AS INTEGER) AS hour,
       CASE WHEN count(w.w) = 0 THEN NULL
            ELSE NOT bool_or(h.hhmm >= w.w.open_hhmm AND h.hhmm < w.w.close_hhmm) END AS closed,
       h.waiting
FROM h LEFT JOIN w ON w.db = h.db AND w.w.transfer_type = h.transfer_type
GROUP BY h.db, h.transfer_type, h.hour, h.waiting
