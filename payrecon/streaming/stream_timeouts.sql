-- Acceptances with no callback or close of the same reference within 20 minutes.
WITH g AS (SELECT seq, event_ts, kind, reference, body FROM gateway_events WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
acc AS (
    SELECT seq AS accept_seq, reference, json_extract_string(body, '$.data.trxId') AS trx_id,
           event_ts AS accepted_ts, event_ts + INTERVAL 20 MINUTE AS deadline_ts
    FROM g WHERE kind = 'response' AND json_extract_string(body, '$.resultCode') = '1'
      AND reference IS NOT NULL
), outc AS (
    SELECT json_extract_string(body, '$.customerReffNumber') AS reference, event_ts FROM g WHERE kind = 'callback'
    UNION ALL
    SELECT json_extract_string(body, '$.referency'), event_ts FROM g WHERE kind = 'close'
)
SELECT a.* FROM acc a
WHERE NOT EXISTS (SELECT 1 FROM outc o WHERE o.reference = a.reference
                  AND o.event_ts BETWEEN a.accepted_ts AND a.deadline_ts)
