-- Receipts and headers per submitted reference, zero included.
WITH s AS (
    SELECT body, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok
    FROM submissions
), k AS (
    SELECT DISTINCT json_extract_string(body, '$.referency') AS reference FROM s WHERE ok
)
SELECT k.reference,
       (SELECT count(*) FROM receipts r WHERE r.reference = k.reference) AS receipt_rows,
       (SELECT count(*) FROM payments p WHERE p.reference = k.reference) AS header_rows
FROM k WHERE k.reference IS NOT NULL AND k.reference <> ''
