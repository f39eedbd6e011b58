-- Instructions joined to header and tenant.
SELECT i.reference, k.db, k.client_id, t.db_code, i.debit_amount
FROM instructions i
JOIN (SELECT DISTINCT reference, db, client_id FROM payments) k ON k.reference = i.reference
JOIN tenants t ON t.db = k.db AND t.client_id = k.client_id
