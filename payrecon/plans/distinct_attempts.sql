-- Distinct (reference, trx_id) pairs of the log; NULL ids form their own pair.
SELECT DISTINCT reference, trx_id FROM payment_log
