-- Headers whose cut-off flag is N or missing.
SELECT reference, db, transfer_type, cutoff FROM payments WHERE cutoff = 'N' OR cutoff IS NULL
