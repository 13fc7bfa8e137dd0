SELECT DISTINCT id_mutation, lot_numero FROM rel_bien JOIN rel_lot_bien USING (id_bien)
