-- Header, receipt and ERP amounts per reference.
WITH latest AS (
    SELECT lookup_key, body FROM (
        SELECT *, row_number() OVER (PARTITION BY lookup_key ORDER BY seq DESC) AS rn
        FROM erp_replies WHERE kind = 'total') WHERE rn = 1
), entries AS (
    SELECT lookup_key, i AS pos, json_extract(body, '$[' || i || ']') AS e
    FROM (SELECT lookup_key, body, unnest(range(0, CAST(json_array_length(body) AS BIGINT))) AS i
          FROM latest WHERE json_type(body) = 'ARRAY')
    UNION ALL
    SELECT lookup_key, CAST(k AS INTEGER), json_extract(body, '$."' || k || '"')
    FROM (SELECT lookup_key, body, unnest(json_keys(body)) AS k
          FROM latest WHERE json_type(body) = 'OBJECT')
), totals AS (
    SELECT lookup_key AS reference,
           CAST(json_extract_string(arg_max(e, pos), '$.totalAmount') AS DECIMAL(21,6)) AS erp_total
    FROM entries GROUP BY lookup_key
), h AS (
    SELECT reference, max(amount) AS header_amount FROM payments WHERE reference IS NOT NULL GROUP BY reference
), r AS (SELECT reference, max(amount) AS receipt_amount FROM receipts GROUP BY reference)
SELECT h.reference, h.header_amount, r.receipt_amount, t.erp_total,
       CASE WHEN r.receipt_amount IS NULL THEN 'no_receipt'
            WHEN t.erp_total IS NULL THEN 'no_total'
            WHEN h.header_amount = r.receipt_amount AND r.receipt_amount = t.erp_total THEN 'matched'
            ELSE 'amount_diff' END AS status
FROM h LEFT JOIN r ON r.reference = h.reference LEFT JOIN totals t ON t.reference = h.reference
