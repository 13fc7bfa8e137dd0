SELECT id_bien, count(lot_numero) AS lot_count
FROM rel_bien LEFT JOIN rel_lot_bien USING (id_bien)
GROUP BY ALL
