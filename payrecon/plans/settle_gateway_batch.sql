-- What each payment with gateway events went through, as last set.
WITH g AS (
  SELECT seq, kind, reference AS ref, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b
  FROM gateway_events WHERE kind IN ('response', 'callback', 'close')),
e AS (
  SELECT seq, kind, b->>'$.resultCode' AS code,
         CASE kind WHEN 'response' THEN ref WHEN 'callback' THEN b->>'$.customerReffNumber' ELSE b->>'$.referency' END AS reference,
         CASE kind WHEN 'response' THEN b->>'$.data.trxId' ELSE coalesce(b->>'$.trxId', '') END AS trx
  FROM g WHERE b IS NOT NULL),
applied AS (
  SELECT *, CASE WHEN kind = 'close' OR (kind = 'response' AND code = '1') THEN 'Y'
                 WHEN kind = 'callback' AND code = '1' THEN NULL ELSE 'N' END AS sets,
         (kind = 'response' AND code = '1') OR (kind = 'callback' AND code IS DISTINCT FROM '1' AND trx <> '') AS sets_id
  FROM e WHERE reference IN (SELECT reference FROM payments) AND (kind <> 'response' OR code IN ('0', '1'))),
firsts AS (
  SELECT trx, min_by(reference, seq) AS reference FROM e WHERE kind = 'callback' AND code = '1'
    AND trx NOT IN (SELECT coalesce(trx_id, '') FROM receipts) GROUP BY trx)
SELECT reference, count(*) AS events, arg_max(sets, seq) AS success,
       max_by(struct_pack(t := trx), seq) FILTER (WHERE sets_id).t AS trx_id,
       (SELECT count(*) FROM firsts f WHERE f.reference = applied.reference) AS new_receipts
FROM applied GROUP BY reference
