-- Next resend number per submitted reference.
WITH s AS (
    SELECT body, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok
    FROM submissions
), k AS (
    SELECT DISTINCT json_extract_string(body, '$.referency') AS reference FROM s WHERE ok
)
SELECT k.reference,
       CAST(coalesce((SELECT max(resend_count) FROM payments p WHERE p.reference = k.reference), 0) + 1
            AS INTEGER) AS next_resend
FROM k WHERE k.reference IS NOT NULL AND k.reference <> ''
