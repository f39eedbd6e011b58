-- Database names in use with their tenant code and client id.
SELECT d.db, t.db IS NOT NULL AS known, t.db_code, t.client_id
FROM (SELECT DISTINCT db FROM payments WHERE db IS NOT NULL) d
LEFT JOIN tenants t ON t.db = d.db
