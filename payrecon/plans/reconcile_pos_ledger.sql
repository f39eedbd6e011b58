-- Sale documents against the ERP's invoices and journals.
WITH s AS (SELECT docnumber, max(grandtotal) AS sale_total FROM pos_lines GROUP BY 1),
e AS (SELECT sale_ref AS docnumber, count(*) FILTER (WHERE kind = 'invoice') AS i, count(*) FILTER (WHERE kind = 'journal') AS j,
             sum(doc_total) FILTER (WHERE kind = 'invoice') AS it, sum(doc_total) FILTER (WHERE kind = 'journal') AS jt
      FROM erp_documents WHERE sale_ref IS NOT NULL GROUP BY 1),
b AS (SELECT docnumber, sale_total, coalesce(i, 0) AS invoices, coalesce(j, 0) AS journals, it, jt,
             docnumber IN (SELECT docnumber FROM s) AS sold
      FROM s FULL JOIN e USING (docnumber))
SELECT docnumber, sale_total, invoices, journals, CAST(it AS DECIMAL(28, 2)) AS invoice_total, CAST(jt AS DECIMAL(28, 2)) AS journal_total,
       CASE WHEN NOT sold THEN 'unknown_sale' WHEN invoices = 0 THEN 'not_invoiced' WHEN journals = 0 THEN 'no_journal'
            WHEN invoices > 1 OR journals > 1 THEN 'doubled' WHEN sale_total = it AND it = jt THEN 'matched' ELSE 'amount_diff' END AS status
FROM b
