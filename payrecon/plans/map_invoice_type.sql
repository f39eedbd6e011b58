-- AP document types mapped to invoice type codes.
WITH latest AS (
    SELECT db, lookup_key, body FROM (
        SELECT *, row_number() OVER (PARTITION BY db, lookup_key ORDER BY seq DESC) AS rn
        FROM erp_replies WHERE kind = 'ap_invoices') WHERE rn = 1
), entries AS (
    SELECT db, lookup_key, i AS pos, json_extract(body, '$[' || i || ']') AS e
    FROM (SELECT db, lookup_key, body, unnest(range(0, CAST(json_array_length(body) AS BIGINT))) AS i
          FROM latest WHERE json_type(body) = 'ARRAY')
    UNION ALL
    SELECT db, lookup_key, CAST(k AS INTEGER), json_extract(body, '$."' || k || '"')
    FROM (SELECT db, lookup_key, body, unnest(json_keys(body)) AS k
          FROM latest WHERE json_type(body) = 'OBJECT')
)
SELECT db, lookup_key AS trx_id, CAST(json_extract_string(e, '$.docEntry') AS BIGINT) AS doc_entry,
       json_extract_string(e, '$.docType') AS doc_type,
       CASE json_extract_string(e, '$.docType') WHEN 'APDP' THEN '204' WHEN 'AP' THEN '18' ELSE '19' END
           AS invoice_type
FROM entries
