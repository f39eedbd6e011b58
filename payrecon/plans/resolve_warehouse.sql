-- Warehouse partner of each distinct (document, store).
SELECT k.docnumber, k.store,
       (SELECT min(card_code) FROM partners p WHERE p.u_whsstore = k.store AND trim(k.store) <> '')
           AS store_card_code,
       (SELECT min(card_code) FROM partners p WHERE p.u_whsstore = k.store AND trim(k.store) <> '')
           IS NOT NULL AS resolved
FROM (SELECT DISTINCT docnumber, store FROM pos_lines) k
