-- Balancing journal lines for posted documents.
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
), posted AS (
    SELECT docnumber, transdate, tender, store_card_code,
           CAST(lines_total - discountvalue + rounding AS DECIMAL(18,2)) AS total
    FROM o WHERE status = 'posted'
)
SELECT docnumber AS doc_number, transdate AS reference_date, 0 AS line_no, tender AS account,
       store_card_code AS contra_account, total AS debit, CAST(0 AS DECIMAL(18,2)) AS credit FROM posted
UNION ALL
SELECT docnumber, transdate, 1, store_card_code, tender, CAST(0 AS DECIMAL(18,2)), total FROM posted
