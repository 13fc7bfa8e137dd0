WITH linked AS (
    SELECT id_bien, count(*) AS links,
           list(lot ORDER BY lot.lot_numero) FILTER (lot.lot_numero IS NOT NULL) AS lots
    FROM rel_lot_bien LEFT JOIN rel_lot AS lot USING (lot_numero)
    GROUP BY id_bien
)
SELECT row_number() OVER (ORDER BY rel_bien.id_bien) AS id_bien, rel_bien.id_bien AS id_bien_src,
       code_type_local, type_local, surface_reelle_bati, nombre_pieces_principales,
       coalesce(links, 0)::INT AS nombre_lots, lots[1].numero_volume AS numero_volume,
       lots[1].lot_numero AS lot1_numero, lots[1].surface_carrez AS lot1_surface_carrez,
       lots[2].lot_numero AS lot2_numero, lots[2].surface_carrez AS lot2_surface_carrez,
       lots[3].lot_numero AS lot3_numero, lots[3].surface_carrez AS lot3_surface_carrez,
       lots[4].lot_numero AS lot4_numero, lots[4].surface_carrez AS lot4_surface_carrez,
       lots[5].lot_numero AS lot5_numero, lots[5].surface_carrez AS lot5_surface_carrez
FROM rel_bien
LEFT JOIN linked USING (id_bien)
LEFT JOIN rel_type_local USING (code_type_local)
