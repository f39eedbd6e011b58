-- Headers with a gateway id that no receipt carries.
SELECT DISTINCT reference, trx_id, db
FROM payments p
WHERE trx_id IS NOT NULL AND trx_id <> ''
  AND NOT EXISTS (SELECT 1 FROM receipts r WHERE r.trx_id = p.trx_id)
