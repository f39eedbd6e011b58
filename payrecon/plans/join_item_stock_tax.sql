-- Items with each warehouse stock row and their tax rate.
SELECT x.item_code, x.s.whs_code, x.s.min_stock, x.s.max_stock, x.vat_group_sa, t.rate
FROM (SELECT item_code, vat_group_sa, unnest(stock) AS s FROM item_master) x
JOIN tax_groups t ON t.code = x.vat_group_sa
