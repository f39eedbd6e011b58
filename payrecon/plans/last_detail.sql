-- Last instruction element per submission and how many were dropped.
WITH s AS (
    SELECT seq, body, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok
    FROM submissions
), d AS (
    SELECT seq, json_extract_string(body, '$.referency') AS reference,
           CASE WHEN json_type(json_extract(body, '$.details')) = 'ARRAY'
                THEN CAST(json_array_length(json_extract(body, '$.details')) AS INTEGER) ELSE 0 END AS n,
           json_extract(body, '$.details[#-1]') AS last
    FROM s WHERE ok
)
SELECT seq, reference, n AS details_count, CAST(greatest(n - 1, 0) AS INTEGER) AS dropped_details,
       json_extract_string(last, '$.customerReferenceNumber') AS last_reference,
       TRY_CAST(trim(json_extract_string(last, '$.debitAmount')) AS DECIMAL(18,2)) AS last_debit_amount,
       json_extract_string(last, '$.remark1') AS last_remark1
FROM d
