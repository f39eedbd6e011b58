-- Instructions after replacement by the last details element of the latest submission per reference.
WITH s AS (
    SELECT seq, body, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok
    FROM submissions
), d AS (
    SELECT seq, CASE WHEN ok THEN json_extract(body, '$.details[#-1]') END AS e FROM s WHERE ok
), u AS (
    SELECT json_extract_string(e, '$.customerReferenceNumber') AS reference,
           json_extract_string(e, '$.debitAccount') AS debit_account,
           json_extract_string(e, '$.creditAccount') AS credit_account,
           TRY_CAST(trim(json_extract_string(e, '$.debitAmount')) AS DECIMAL(18,2)) AS debit_amount,
           TRY_CAST(json_extract_string(e, '$.valueDate') AS DATE) AS value_date,
           json_extract_string(e, '$.remark1') AS remark1,
           row_number() OVER (PARTITION BY json_extract_string(e, '$.customerReferenceNumber')
                              ORDER BY seq DESC) AS rn
    FROM d WHERE e IS NOT NULL AND json_type(e) = 'OBJECT'
)
SELECT reference, debit_account, credit_account, debit_amount, value_date, remark1, 'stored' AS source
FROM instructions WHERE reference NOT IN (SELECT reference FROM u WHERE rn = 1 AND reference IS NOT NULL)
UNION ALL
SELECT reference, debit_account, credit_account, debit_amount, value_date, remark1, 'replaced'
FROM u WHERE rn = 1 AND reference IS NOT NULL
