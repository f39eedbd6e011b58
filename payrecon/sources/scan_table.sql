-- Payment headers, chosen columns, as stored.
SELECT reference, db, amount, trans_ts FROM payments
