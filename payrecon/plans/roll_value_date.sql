-- Past value dates roll to 2025-04-01.
SELECT reference, value_date,
       CASE WHEN value_date < DATE '2025-04-01' THEN DATE '2025-04-01' ELSE value_date END AS rolled_date
FROM instructions
