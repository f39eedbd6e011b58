-- ERP lines of transactions with all three payment lookups, marked posted.
WITH latest AS (
    SELECT db, lookup_key, body FROM (
        SELECT *, row_number() OVER (PARTITION BY db, lookup_key ORDER BY seq DESC) AS rn
        FROM erp_replies WHERE kind = 'lines') WHERE rn = 1
), entries AS (
    SELECT db, lookup_key, i AS pos, json_extract(body, '$[' || i || ']') AS e
    FROM (SELECT db, lookup_key, body, unnest(range(0, CAST(json_array_length(body) AS BIGINT))) AS i
          FROM latest WHERE json_type(body) = 'ARRAY')
    UNION ALL
    SELECT db, lookup_key, CAST(k AS INTEGER), json_extract(body, '$."' || k || '"')
    FROM (SELECT db, lookup_key, body, unnest(json_keys(body)) AS k
          FROM latest WHERE json_type(body) = 'OBJECT')
),
posted AS (
    SELECT db, lookup_key AS trx_id FROM erp_replies
    WHERE kind IN ('pay_header', 'ap_invoices', 'cash_flow')
    GROUP BY db, lookup_key HAVING count(DISTINCT kind) = 3
)
SELECT e.db, json_extract_string(e.e, '$.trxId') AS trx_id,
       CAST(json_extract_string(e.e, '$.docEntry') AS BIGINT) AS doc_entry,
       CAST(json_extract_string(e.e, '$.lineId') AS INTEGER) AS line_id,
       json_extract_string(e.e, '$.outType') AS out_type, 'Success' AS status
FROM entries e JOIN posted p ON p.db = e.db AND p.trx_id = json_extract_string(e.e, '$.trxId')
WHERE json_extract_string(e.e, '$.docEntry') IS NOT NULL
