-- The store extract as written to and read back from JSON records.
SELECT card_code, card_name, u_whsstore, update_date FROM partners
WHERE u_whsstore IS NOT NULL AND trim(u_whsstore) <> '' AND update_date >= DATE '2025-01-01'
