-- Changed partners, one row per address (row order is checked separately).
SELECT p.card_code, p.doc_entry, p.card_name, p.card_type, p.group_code, p.phone1, p.cellular,
       p.fax, p.e_mail, p.cntct_prsn, p.notes, p.slp_code, p.alias_name, p.valid_for,
       p.frozen_for, p.ship_to_def, p.bill_to_def, p.group_num, p.intrst_rate, p.list_num,
       p.free_text, p.user_sign, p.update_date,
       x.a.address, x.a.street, x.a.block, x.a.zip_code, x.a.city, x.a.county, x.a.country, x.a.state
FROM partners p
LEFT JOIN (SELECT card_code, unnest(addresses) AS a FROM partners) x ON x.card_code = p.card_code
WHERE p.update_date >= DATE '2025-01-01'
