-- Audit rows for ERP lines of failed payments.
WITH latest AS (
    SELECT db, lookup_key, body FROM (
        SELECT *, row_number() OVER (PARTITION BY db, lookup_key ORDER BY seq DESC) AS rn
        FROM erp_replies WHERE kind = 'lines') WHERE rn = 1
), entries AS (
    SELECT db, lookup_key, i AS pos, json_extract(body, '$[' || i || ']') AS e
    FROM (SELECT db, lookup_key, body, unnest(range(0, CAST(json_array_length(body) AS BIGINT))) AS i
          FROM latest WHERE json_type(body) = 'ARRAY')
    UNION ALL
    SELECT db, lookup_key, CAST(k AS INTEGER), json_extract(body, '$."' || k || '"')
    FROM (SELECT db, lookup_key, body, unnest(json_keys(body)) AS k
          FROM latest WHERE json_type(body) = 'OBJECT')
), lines AS (
    SELECT db, lookup_key AS reference, CAST(json_extract_string(e, '$.docEntry') AS BIGINT) AS doc_entry,
           CAST(json_extract_string(e, '$.lineId') AS INTEGER) AS line_id,
           json_extract_string(e, '$.trxId') AS line_trx_id,
           json_extract_string(e, '$.outType') AS line_out_type,
           json_extract_string(e, '$.processType') AS process_type,
           json_extract_string(e, '$.paymentMeans') AS payment_means,
           json_extract_string(e, '$.bankPaymentMeans') AS bank_payment_means,
           json_extract_string(e, '$.sourcePayment') AS source_payment
    FROM entries WHERE json_extract_string(e, '$.docEntry') IS NOT NULL
)
SELECT l.line_out_type AS out_type, l.doc_entry, l.db, 'N' AS flag, DATE '2025-04-01' AS audit_date,
       l.reference
FROM lines l
JOIN (SELECT DISTINCT db, reference FROM payments WHERE success = 'N') f
  ON f.db = l.db AND f.reference = l.reference
