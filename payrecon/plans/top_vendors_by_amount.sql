-- Ten vendors with the largest settled amount per tenant.
WITH f AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trx_id ORDER BY received_date ASC NULLS LAST,
                   reference ASC NULLS LAST, amount ASC NULLS LAST) AS rn FROM receipts) WHERE rn = 1
), o AS (
    SELECT reference, db, upper(trim(vendor)) AS vendor FROM (
        SELECT *, row_number() OVER (PARTITION BY reference ORDER BY db ASC NULLS FIRST,
                                     vendor ASC NULLS FIRST) AS rn FROM payments) WHERE rn = 1
), t AS (
    SELECT o.db, o.vendor, CAST(sum(f.amount) AS DECIMAL(28,2)) AS settled, count(*) AS receipts
    FROM f JOIN o ON o.reference = f.reference GROUP BY o.db, o.vendor
)
SELECT db, vendor, settled, receipts, CAST(position AS INTEGER) AS position FROM (
    SELECT *, row_number() OVER (PARTITION BY db ORDER BY settled DESC NULLS LAST, vendor ASC NULLS LAST)
              AS position FROM t) WHERE position <= 10
