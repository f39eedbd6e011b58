-- Header times in the gateway's and the ERP's text formats.
SELECT reference,
       strftime(timezone('UTC', trans_ts), '%Y%m%d') AS ymd,
       strftime(timezone('UTC', trans_ts), '%H%M%S') AS hms,
       strftime(timezone('UTC', trans_ts), '%I%M') AS hhmi,
       strftime(timezone('UTC', trans_ts), '%Y-%m-%d') AS iso_date,
       strftime(timezone('UTC', trans_ts), '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS iso_ts
FROM payments
