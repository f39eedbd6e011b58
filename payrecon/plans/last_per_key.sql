-- Latest ERP total per tenant and reference.
WITH latest AS (
    SELECT db, lookup_key, body FROM (
        SELECT *, row_number() OVER (PARTITION BY db, lookup_key ORDER BY seq DESC) AS rn
        FROM erp_replies WHERE kind = 'total') WHERE rn = 1
), entries AS (
    SELECT db, lookup_key, i AS pos, json_extract(body, '$[' || i || ']') AS e
    FROM (SELECT db, lookup_key, body, unnest(range(0, CAST(json_array_length(body) AS BIGINT))) AS i
          FROM latest WHERE json_type(body) = 'ARRAY')
    UNION ALL
    SELECT db, lookup_key, CAST(k AS INTEGER), json_extract(body, '$."' || k || '"')
    FROM (SELECT db, lookup_key, body, unnest(json_keys(body)) AS k
          FROM latest WHERE json_type(body) = 'OBJECT')
),
counts AS (SELECT db, lookup_key, count(*) AS replies FROM erp_replies WHERE kind = 'total'
           GROUP BY db, lookup_key)
SELECT c.db, c.lookup_key AS reference,
       CAST(json_extract_string(arg_max(x.e, x.pos), '$.totalAmount') AS DECIMAL(21,6)) AS total_amount,
       CAST(count(x.pos) AS INTEGER) AS entries, c.replies
FROM counts c LEFT JOIN entries x ON x.db = c.db AND x.lookup_key = c.lookup_key
GROUP BY c.db, c.lookup_key, c.replies
