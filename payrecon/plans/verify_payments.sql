-- Verification answers from the stored headers.
WITH q AS (
    SELECT seq, json_extract_string(body, '$.trxId') AS trx_id FROM gateway_events
    WHERE kind = 'verify' AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), h AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY trx_id ORDER BY reference DESC NULLS LAST,
                                     trans_ts DESC NULLS LAST, out_type DESC, payment_no DESC,
                                     vendor DESC, account DESC, amount DESC) AS rn
        FROM payments WHERE trx_id IS NOT NULL AND trx_id <> '') WHERE rn = 1
)
SELECT q.seq, q.trx_id, h.trx_id IS NOT NULL AS found, h.out_type, h.payment_no, h.reference,
       h.vendor, h.account, h.amount,
       strftime(timezone('UTC', h.trans_ts), '%Y%m%d') AS trans_date,
       strftime(timezone('UTC', h.trans_ts), '%H%M%S') AS trans_time,
       h.status, h.reason, h.bank_charge, h.flag_udo, h.source_account, h.transfer_type, h.client_id
FROM q LEFT JOIN h ON h.trx_id = q.trx_id
