-- Reference parts; the last two digits of the third part give the line number's width.
WITH r AS (
    SELECT DISTINCT reference,
           CASE WHEN len(string_split(reference, '/')) >= 1 THEN string_split(reference, '/')[1] END AS p1,
           CASE WHEN len(string_split(reference, '/')) >= 2 THEN string_split(reference, '/')[2] END AS p2,
           CASE WHEN len(string_split(reference, '/')) >= 3 THEN string_split(reference, '/')[3] END AS p3
    FROM payments
)
SELECT reference, p1 AS ref_type, p2 AS doc_num,
       CASE WHEN regexp_full_match(p3, '[0-9]{3,}')
             AND CAST(right(p3, 2) AS INTEGER) BETWEEN 1 AND length(p3) - 2
            THEN CAST(left(p3, CAST(right(p3, 2) AS INTEGER)) AS INTEGER) END AS line_num
FROM r
