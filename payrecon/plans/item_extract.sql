-- Active items per warehouse with tax rate.
SELECT DISTINCT x.item_code, x.code_bars, x.item_name, x.sal_unit_msr, substring(x.user_text, 1, 1000) AS user_text,
       x.create_date, x.update_date, x.avg_price, x.on_hand, x.s.whs_code, x.s.min_stock,
       x.s.max_stock, t.rate
FROM (SELECT *, unnest(stock) AS s FROM item_master WHERE valid_for = 'Y' AND item_type <> 'F') x
JOIN tax_groups t ON t.code = x.vat_group_sa
