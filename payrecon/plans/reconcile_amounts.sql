-- Instruction amounts against the latest ERP total of the reference (any tenant).
WITH latest AS (
    SELECT lookup_key, body FROM (
        SELECT *, row_number() OVER (PARTITION BY lookup_key ORDER BY seq DESC) AS rn
        FROM erp_replies WHERE kind = 'total') WHERE rn = 1
), entries AS (
    SELECT lookup_key, i AS pos, json_extract(body, '$[' || i || ']') AS e
    FROM (SELECT lookup_key, body, unnest(range(0, CAST(json_array_length(body) AS BIGINT))) AS i
          FROM latest WHERE json_type(body) = 'ARRAY')
    UNION ALL
    SELECT lookup_key, CAST(k AS INTEGER), json_extract(body, '$."' || k || '"')
    FROM (SELECT lookup_key, body, unnest(json_keys(body)) AS k
          FROM latest WHERE json_type(body) = 'OBJECT')
), totals AS (
    SELECT lookup_key AS reference,
           CAST(json_extract_string(arg_max(e, pos), '$.totalAmount') AS DECIMAL(21,6)) AS erp_total
    FROM entries GROUP BY lookup_key
)
SELECT i.reference, i.debit_amount, t.erp_total,
       coalesce(i.debit_amount = t.erp_total, false) AS matched
FROM (SELECT DISTINCT reference, debit_amount FROM instructions) i
LEFT JOIN totals t ON t.reference = i.reference
