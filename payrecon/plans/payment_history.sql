-- Distinct history rows with times rendered to the second.
SELECT DISTINCT out_type, payment_no, trx_id, reference, vendor, account, amount,
       strftime(timezone('UTC', trans_ts), '%Y%m%d') AS trans_date,
       strftime(timezone('UTC', trans_ts), '%H%M%S') AS trans_time,
       status, reason, bank_charge, flag_udo, source_account, transfer_type, client_id, error_code
FROM payment_log
