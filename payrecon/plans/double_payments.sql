-- Requests of one vendor, account and amount under several references, each at
-- most 30 days after the one before.
WITH s AS (
  SELECT event_ts, body FROM submissions WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
asked AS (
  SELECT reference, vendor, account, amount, trans_ts AS ts FROM payments
  UNION ALL
  SELECT json_extract_string(body, '$.referency'), json_extract_string(body, '$.vendor'), json_extract_string(body, '$.account'),
         TRY_CAST(trim(json_extract_string(body, '$.amount')) AS DECIMAL(18, 2)), event_ts FROM s),
requests AS (
  SELECT reference, lower(trim(vendor)) AS vendor, account, amount, ts FROM asked
  WHERE trim(reference) <> '' AND trim(vendor) <> '' AND trim(account) <> '' AND amount IS NOT NULL AND ts IS NOT NULL),
steps AS (
  SELECT *, CASE WHEN ts <= lag(ts) OVER w + INTERVAL 30 DAY THEN 0 ELSE 1 END AS opens
  FROM requests WINDOW w AS (PARTITION BY vendor, account, amount ORDER BY ts)),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY vendor, account, amount ORDER BY ts ROWS UNBOUNDED PRECEDING) AS n FROM steps)
SELECT vendor, account, amount, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT reference) AS payments,
       count(DISTINCT CASE WHEN reference IN (SELECT reference FROM receipts WHERE reference IS NOT NULL) THEN reference END) AS paid,
       CAST(amount * (count(DISTINCT reference) - 1) AS DECIMAL(28, 2)) AS excess
FROM numbered GROUP BY vendor, account, amount, n HAVING count(DISTINCT reference) > 1
