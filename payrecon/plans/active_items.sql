-- Valid items not of type F.
SELECT item_code, item_type, valid_for FROM item_master WHERE valid_for = 'Y' AND item_type <> 'F'
