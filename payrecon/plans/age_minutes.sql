-- Minutes since each header's submission time, as of 2025-04-01.
SELECT reference, trans_ts,
       (epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(trans_ts)) / 60000000.0 AS age_minutes
FROM payments
