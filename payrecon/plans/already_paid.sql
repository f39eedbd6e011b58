-- Submissions whose reference already has receipts.
WITH s AS (
    SELECT seq, body, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok
    FROM submissions
), v AS (SELECT seq, json_extract_string(body, '$.referency') AS reference FROM s WHERE ok)
SELECT v.seq, v.reference, count(*) AS receipts
FROM v JOIN receipts r ON r.reference = v.reference
GROUP BY v.seq, v.reference
