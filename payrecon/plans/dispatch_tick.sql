-- One dispatch pass at 00:00 UTC on 2025-04-01: route and action of every queued header.
WITH q AS (
    SELECT *, row_number() OVER () AS qid FROM (
        SELECT DISTINCT * FROM payments p
        WHERE interfacing = '0'
          AND EXISTS (SELECT 1 FROM payment_log l WHERE l.reference = p.reference))
), w AS (SELECT db, unnest(cutoff_windows) AS w FROM tenants),
state AS (
    SELECT q.qid,
           CASE WHEN count(w.w) = 0 THEN NULL
                ELSE NOT bool_or('0000' >= w.w.open_hhmm AND '0000' < w.w.close_hhmm) END AS closed
    FROM q LEFT JOIN w ON w.db = q.db AND w.w.transfer_type = q.transfer_type
    GROUP BY q.qid
), latest AS (
    SELECT db, lookup_key, body FROM (
        SELECT *, row_number() OVER (PARTITION BY db, lookup_key ORDER BY seq DESC) AS rn
        FROM erp_replies WHERE kind = 'total') WHERE rn = 1
), entries AS (
    SELECT db, lookup_key, i AS pos, json_extract(body, '$[' || i || ']') AS e
    FROM (SELECT db, lookup_key, body, unnest(range(0, CAST(json_array_length(body) AS BIGINT))) AS i
          FROM latest WHERE json_type(body) = 'ARRAY')
    UNION ALL
    SELECT db, lookup_key, CAST(k AS INTEGER), json_extract(body, '$."' || k || '"')
    FROM (SELECT db, lookup_key, body, unnest(json_keys(body)) AS k
          FROM latest WHERE json_type(body) = 'OBJECT')
), totals AS (
    SELECT db, lookup_key AS reference,
           CAST(json_extract_string(arg_max(e, pos), '$.totalAmount') AS DECIMAL(21,6)) AS erp_total
    FROM entries GROUP BY db, lookup_key
)
SELECT q.reference, q.db, q.transfer_type,
       CASE WHEN EXISTS (SELECT 1 FROM payment_log l WHERE l.reference = q.reference
                         AND (l.trx_id IS NULL OR l.trx_id <> ''))
            THEN 'RESEND_PAYMENT' ELSE 'PAYMENT' END AS action,
       CASE WHEN s.closed IS NULL THEN 'hold'
            WHEN s.closed THEN 'cutoff'
            WHEN NOT EXISTS (SELECT 1 FROM instructions i WHERE i.reference = q.reference) THEN 'no_instruction'
            WHEN NOT EXISTS (SELECT 1 FROM instructions i JOIN totals t
                             ON t.reference = i.reference AND t.db = q.db
                             WHERE i.reference = q.reference AND i.debit_amount = t.erp_total) THEN 'mismatch'
            ELSE 'send' END AS route
FROM q JOIN state s ON s.qid = q.qid
