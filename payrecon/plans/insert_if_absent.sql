-- Next receipts: stored rows plus the first success callback of each new id.
WITH c AS (
    SELECT seq, event_ts, CASE WHEN json_valid(body) THEN json_extract_string(body, '$.trxId') END AS trx_id,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.customerReffNumber') END AS reference,
           CASE WHEN json_valid(body) THEN TRY_CAST(trim(json_extract_string(body, '$.valueAmount')) AS DECIMAL(18,2)) END AS amount
    FROM gateway_events
    WHERE kind = 'callback'
      AND CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
               THEN json_extract_string(body, '$.resultCode') = '1' ELSE false END
), f AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trx_id ORDER BY seq) AS rn FROM c
                   WHERE trx_id IS NOT NULL AND trx_id <> '') WHERE rn = 1
)
SELECT trx_id, reference, amount, received_date, 'stored' AS source FROM receipts
UNION ALL
SELECT trx_id, reference, amount, CAST(timezone('UTC', event_ts) AS DATE), 'new' FROM f
WHERE trx_id NOT IN (SELECT trx_id FROM receipts)
