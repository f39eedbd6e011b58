-- Handled headers not marked successful; NULL flags pass no test.
SELECT reference, db, interfacing, success, cutoff FROM payments
WHERE interfacing IN ('1') AND success IS NOT NULL AND success NOT IN ('Y')
