-- Steps from each logged status to the next one of the payment.
WITH steps AS (
  SELECT reference, status AS a, lead(status) OVER w AS b, trans_ts, lead(trans_ts) OVER w AS next_ts,
         row_number() OVER (PARTITION BY reference ORDER BY trans_ts DESC, seq DESC) AS from_end
  FROM (SELECT DISTINCT seq, reference, status, trans_ts FROM payment_log)
  WINDOW w AS (PARTITION BY reference ORDER BY trans_ts, seq))
SELECT a AS from_status, b AS to_status, count(*) AS steps, count(DISTINCT reference) AS payments,
       avg(epoch_us(next_ts) - epoch_us(trans_ts)) / 6e7 AS avg_minutes,
       max(epoch_us(next_ts) - epoch_us(trans_ts)) / 6e7 AS max_minutes
FROM steps WHERE from_end > 1 GROUP BY 1, 2
