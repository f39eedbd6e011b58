-- Payments per client and status at the end of each day.
WITH l AS (SELECT DISTINCT seq, reference, status, trans_ts, client_id, amount FROM payment_log),
days AS (SELECT unnest(generate_series(min(trans_ts)::DATE, max(trans_ts)::DATE, INTERVAL 1 DAY))::DATE AS day FROM l),
ends AS (SELECT reference, trans_ts::DATE AS day, max_by(struct_pack(c := client_id, s := status, a := amount), (trans_ts, seq)) AS r
         FROM l GROUP BY 1, 2),
held AS (SELECT r, day AS since, lead(day) OVER (PARTITION BY reference ORDER BY day) AS until FROM ends)
SELECT d.day, r.c AS client_id, r.s AS status, count(*) AS payments, CAST(sum(coalesce(r.a, 0)) AS DECIMAL(28, 2)) AS amount
FROM days d JOIN held h ON d.day >= h.since AND (h.until IS NULL OR d.day < h.until)
GROUP BY 1, 2, 3
