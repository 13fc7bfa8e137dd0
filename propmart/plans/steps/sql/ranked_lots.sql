SELECT *, row_number() OVER (PARTITION BY id_bien ORDER BY lot_numero) AS lot_rank
FROM rel_lot_bien
