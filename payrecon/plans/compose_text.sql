-- Status remark and line label per header.
SELECT reference,
       substring('Payment ' || payment_no || ' - ' || reason, 1, 1000) AS remark,
       CASE WHEN out_type = 'OUT' THEN 'H2H' ELSE payment_no || ' - Open' END AS label
FROM payments
