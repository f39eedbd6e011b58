-- Cash-flow lines with the whole bank charge on line 1, positive charges only.
WITH latest AS (
    SELECT db, lookup_key, body FROM (
        SELECT *, row_number() OVER (PARTITION BY db, lookup_key ORDER BY seq DESC) AS rn
        FROM erp_replies WHERE kind = 'cash_flow') WHERE rn = 1
), entries AS (
    SELECT db, lookup_key, i AS pos, json_extract(body, '$[' || i || ']') AS e
    FROM (SELECT db, lookup_key, body, unnest(range(0, CAST(json_array_length(body) AS BIGINT))) AS i
          FROM latest WHERE json_type(body) = 'ARRAY')
    UNION ALL
    SELECT db, lookup_key, CAST(k AS INTEGER), json_extract(body, '$."' || k || '"')
    FROM (SELECT db, lookup_key, body, unnest(json_keys(body)) AS k
          FROM latest WHERE json_type(body) = 'OBJECT')
),
charges AS (SELECT trx_id, max(bank_charge) AS charge FROM payments WHERE trx_id IS NOT NULL GROUP BY trx_id),
numbered AS (
    SELECT db, lookup_key AS trx_id,
           CAST(row_number() OVER (PARTITION BY db, lookup_key ORDER BY pos) AS INTEGER) AS line,
           CAST(json_extract_string(e, '$.rowNo') AS INTEGER) AS row_no,
           CAST(json_extract_string(e, '$.cashFlowId') AS INTEGER) AS cash_flow_id,
           TRY_CAST(trim(json_extract_string(e, '$.amount')) AS DECIMAL(18,2)) AS amount
    FROM entries
)
SELECT n.db, n.trx_id, n.line, n.row_no, n.cash_flow_id,
       CAST(CASE WHEN n.line = 1 THEN n.amount + c.charge ELSE n.amount END AS DECIMAL(18,2)) AS amount
FROM numbered n JOIN charges c ON c.trx_id = n.trx_id
WHERE c.charge > 0
