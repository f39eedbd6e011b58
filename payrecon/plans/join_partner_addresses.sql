-- Partners with each address; partners without any keep one row.
SELECT p.card_code, p.card_name, x.a.address, x.a.street, x.a.city, x.a.zip_code, x.a.country
FROM partners p
LEFT JOIN (SELECT card_code, unnest(addresses) AS a FROM partners) x ON x.card_code = p.card_code
