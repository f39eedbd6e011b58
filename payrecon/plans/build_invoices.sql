-- One invoice per document not in conflict with a store partner; lines nested by rownumber.
WITH u AS (SELECT DISTINCT * FROM pos_lines),
conf AS (
    SELECT docnumber, count(*) > 1 AS conflict FROM (
        SELECT DISTINCT docnumber, remarks, grandtotal, store, cardtype, edc, transdate, customercode FROM u)
    GROUP BY docnumber
),
head AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY docnumber
                   ORDER BY rownumber ASC NULLS LAST, grandtotal ASC NULLS LAST) AS rn FROM u) WHERE rn = 1
),
tot AS (SELECT docnumber, sum(totalamount) AS lines_total FROM u GROUP BY docnumber),
d AS (
    SELECT h.*, c.conflict, t.lines_total,
           (SELECT min(card_code) FROM partners p
            WHERE p.u_whsstore = h.store AND trim(h.store) <> '') AS store_card_code,
           CASE WHEN h.cardtype = 'Tunai' AND coalesce(trim(h.edc), '') = ''
                  THEN (SELECT min(card_code) FROM partners p WHERE contains(p.card_name, 'CASH ON HAND'))
                WHEN h.cardtype IN ('QPAY', 'ZWALLET') THEN 'B-WALLET'
                WHEN coalesce(trim(h.edc), '') <> ''
                  THEN (SELECT min(card_code) FROM partners p WHERE contains(p.card_name, h.edc))
           END AS tender
    FROM head h JOIN conf c ON c.docnumber = h.docnumber JOIN tot t ON t.docnumber = h.docnumber
),
o AS (
    SELECT *, CASE WHEN conflict THEN 'conflict' WHEN store_card_code IS NULL THEN 'no_store'
                   WHEN tender IS NULL THEN 'no_tender' ELSE 'posted' END AS status
    FROM d
), items AS (
    SELECT docnumber,
           list(struct_pack(item_code := itemcode, quantity := quantity, price_after_vat := sellingprice,
                            warehouse_code := store, ship_date := deliverydate,
                            discount_percent := ddiscountpercent, free_text := remarks_d)
                ORDER BY rownumber NULLS FIRST, itemcode NULLS FIRST, quantity NULLS FIRST,
                         sellingprice NULLS FIRST, store NULLS FIRST, deliverydate NULLS FIRST,
                         ddiscountpercent NULLS FIRST, remarks_d NULLS FIRST) AS lines
    FROM u GROUP BY docnumber
)
SELECT o.store_card_code AS card_code, o.docnumber AS doc_number, o.billto AS bill_to,
       o.shipto AS ship_to, o.transdate AS doc_date, o.duedate AS due_date, o.remarks AS comments,
       o.taxpercent AS vat_percent, o.discountpercent AS discount_percent, o.rounding,
       o.userid AS user_id, o.customercode AS member, i.lines
FROM o JOIN items i ON i.docnumber = o.docnumber
WHERE NOT o.conflict AND o.store_card_code IS NOT NULL
