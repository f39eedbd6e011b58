-- Header totals against line sums and tenders.
WITH u AS (SELECT DISTINCT * FROM pos_lines),
head AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY docnumber
                   ORDER BY rownumber ASC NULLS LAST, grandtotal ASC NULLS LAST) AS rn FROM u) WHERE rn = 1
),
tot AS (SELECT docnumber, sum(totalamount) AS lines_total FROM u GROUP BY docnumber)
SELECT h.docnumber, CAST(t.lines_total AS DECIMAL(18,2)) AS lines_total, h.grandtotal,
       CAST(t.lines_total - h.discountvalue + h.rounding AS DECIMAL(18,2)) AS expected_total,
       CAST(h.cash + h.card + h.transfer + h.giro + h.voucher AS DECIMAL(18,2)) AS tendered,
       CAST(t.lines_total - h.discountvalue + h.rounding AS DECIMAL(18,2)) = h.grandtotal AS totals_ok,
       (h.cash + h.card + h.transfer + h.giro + h.voucher) - h.changed = h.totalpayment AS tender_ok
FROM head h JOIN tot t ON t.docnumber = h.docnumber
