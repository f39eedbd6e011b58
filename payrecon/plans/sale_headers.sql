-- Distinct header variants per document with their count.
WITH v AS (SELECT DISTINCT docnumber, customercode, transdate, remarks, grandtotal, store, cardtype, edc
           FROM pos_lines)
SELECT *, count(*) OVER (PARTITION BY docnumber) AS variants FROM v
