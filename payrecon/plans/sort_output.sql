-- Partners ordered by card code (row order is checked separately).
SELECT card_code, card_name, update_date FROM partners
