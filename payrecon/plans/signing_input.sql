-- SHA-1 of the signed text per queued payment and instruction row.
WITH q AS (SELECT DISTINCT reference, db, client_id FROM payments WHERE interfacing = '0'),
t AS (
    SELECT q.reference, q.db,
           q.client_id || t.client_secret || '2025-04-01T00:00:00.000Z' || i.debit_account
               || i.credit_account || CAST(i.debit_amount AS VARCHAR) || q.reference AS text
    FROM q JOIN instructions i ON i.reference = q.reference
    JOIN tenants t ON t.db = q.db AND t.client_id = q.client_id
)
SELECT reference, db, sha1(text) AS sign_hash FROM t WHERE text IS NOT NULL
