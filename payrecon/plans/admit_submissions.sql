-- Admission decisions, walked one submission at a time per reference (recursive).
WITH RECURSIVE s AS (
    SELECT seq, body, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok
    FROM submissions
), v AS (
    SELECT seq, CASE WHEN ok THEN json_extract_string(body, '$.referency') END AS reference,
           CASE WHEN ok THEN json_extract_string(body, '$.paymentOutType') END AS out_type,
           CAST(CASE WHEN ok THEN greatest(coalesce(CAST(json_array_length(json_extract(body, '$.details')) AS BIGINT), 0) - 1, 0)
                END AS INTEGER) AS details_dropped
    FROM s WHERE ok
), good AS (
    SELECT *, row_number() OVER (PARTITION BY reference ORDER BY seq) AS rn
    FROM v WHERE reference IS NOT NULL AND reference <> ''
), init AS (
    SELECT g.reference,
           coalesce((SELECT max(resend_count) FROM payments p WHERE p.reference = g.reference), 0) AS stored,
           EXISTS (SELECT 1 FROM payments p WHERE p.reference = g.reference) AS has_header,
           EXISTS (SELECT 1 FROM receipts r WHERE r.reference = g.reference) AS paid
    FROM (SELECT DISTINCT reference FROM good) g
), walk(reference, rn, seq, decision, resend_no, header, resends, paid) AS (
    SELECT g.reference, g.rn, g.seq, d.decision, d.resend_no,
           i.has_header OR d.decision IN ('new', 'resend'),
           i.stored + CASE WHEN d.decision = 'resend' THEN 1 ELSE 0 END, i.paid
    FROM good g JOIN init i ON i.reference = g.reference,
    LATERAL (SELECT
        CASE WHEN i.paid THEN 'paid'
             WHEN g.out_type = 'OUT' AND NOT i.has_header THEN 'new'
             WHEN g.out_type = 'OUT' THEN 'duplicate'
             WHEN i.stored + 1 <= 3 THEN 'resend' ELSE 'over_cap' END AS decision,
        CASE WHEN NOT i.paid AND g.out_type IS DISTINCT FROM 'OUT' THEN i.stored + 1 END AS resend_no) d
    WHERE g.rn = 1
    UNION ALL
    SELECT g.reference, g.rn, g.seq, d.decision, d.resend_no,
           w.header OR d.decision IN ('new', 'resend'),
           w.resends + CASE WHEN d.decision = 'resend' THEN 1 ELSE 0 END, w.paid
    FROM walk w JOIN good g ON g.reference = w.reference AND g.rn = w.rn + 1,
    LATERAL (SELECT
        CASE WHEN w.paid THEN 'paid'
             WHEN g.out_type = 'OUT' AND NOT w.header THEN 'new'
             WHEN g.out_type = 'OUT' THEN 'duplicate'
             WHEN w.resends + 1 <= 3 THEN 'resend' ELSE 'over_cap' END AS decision,
        CASE WHEN NOT w.paid AND g.out_type IS DISTINCT FROM 'OUT' THEN w.resends + 1 END AS resend_no) d
)
SELECT g.seq, g.reference, g.out_type, w.decision, CAST(w.resend_no AS INTEGER) AS resend_no,
       g.details_dropped
FROM good g JOIN walk w ON w.reference = g.reference AND w.rn = g.rn
UNION ALL
SELECT s.seq, NULL, NULL, 'rejected', NULL,
       CAST(CASE WHEN s.ok THEN greatest(coalesce(CAST(json_array_length(json_extract(s.body, '$.details')) AS BIGINT), 0) - 1, 0)
                 ELSE 0 END AS INTEGER)
FROM s LEFT JOIN v ON v.seq = s.seq
WHERE NOT s.ok OR v.reference IS NULL OR v.reference = ''
