-- The staged batch: every line with the batch size.
SELECT docnumber, rownumber, itemcode, totalamount, count(*) OVER () AS batch_rows FROM pos_lines
