-- Partners updated on or after 2025-01-01.
SELECT card_code, update_date FROM partners WHERE update_date >= DATE '2025-01-01'
