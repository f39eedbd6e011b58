-- Tender rule and ledger account per distinct (document, card type, terminal).
WITH k AS (SELECT DISTINCT docnumber, cardtype, edc FROM pos_lines),
r AS (
    SELECT *, CASE WHEN cardtype = 'Tunai' AND coalesce(trim(edc), '') = '' THEN 'cash'
                   WHEN cardtype IN ('QPAY', 'ZWALLET') THEN 'wallet'
                   WHEN coalesce(trim(edc), '') <> '' THEN 'terminal' ELSE 'unresolved' END AS rule
    FROM k
)
SELECT docnumber, cardtype, edc, rule,
       CASE rule WHEN 'cash' THEN (SELECT min(card_code) FROM partners p WHERE contains(p.card_name, 'CASH ON HAND'))
                 WHEN 'wallet' THEN 'B-WALLET'
                 WHEN 'terminal' THEN (SELECT min(card_code) FROM partners p WHERE contains(p.card_name, r.edc))
       END AS tender_account
FROM r
