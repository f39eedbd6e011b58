-- Verification answers waiting up to 140 seconds for the id.
WITH g AS (SELECT seq, event_ts, kind, reference, body FROM gateway_events WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
req AS (SELECT seq, json_extract_string(body, '$.trxId') AS trx_id, event_ts FROM g WHERE kind = 'verify'),
known AS (
    SELECT seq, json_extract_string(body, '$.data.trxId') AS trx_id, reference, event_ts FROM g
    WHERE kind = 'response' AND json_extract_string(body, '$.resultCode') = '1'
), m AS (
    SELECT r.seq, k.reference, k.event_ts AS known_ts,
           row_number() OVER (PARTITION BY r.seq ORDER BY k.event_ts, k.seq) AS rn
    FROM req r JOIN known k ON k.trx_id = r.trx_id AND k.event_ts <= r.event_ts + INTERVAL 140 SECOND
)
SELECT r.seq, r.trx_id, m.seq IS NOT NULL AS found, m.reference,
       CASE WHEN m.seq IS NULL THEN NULL WHEN m.known_ts <= r.event_ts THEN r.event_ts ELSE m.known_ts END
           AS answered_ts
FROM req r LEFT JOIN m ON m.seq = r.seq AND m.rn = 1
