SELECT id_mutation, year(date_mutation)::INT AS annee, date_mutation, nature_mutation,
       valeur_fonciere, id_parcelle, code_commune, nom_commune, code_departement,
       (SELECT count(*) FROM rel_bien WHERE id_mutation = sale.id_mutation) AS property_count,
       (SELECT sum(surface_reelle_bati)::BIGINT FROM rel_bien
        WHERE id_mutation = sale.id_mutation) AS built_area,
       (SELECT count(DISTINCT lot_numero) FROM rel_bien JOIN rel_lot_bien USING (id_bien)
        WHERE id_mutation = sale.id_mutation) AS lot_count,
       (SELECT coalesce(string_agg(code_nature_culture, '|' ORDER BY code_nature_culture), '')
        FROM rel_parcelle_culture WHERE id_parcelle = sale.id_parcelle) AS land_uses
FROM rel_mutation AS sale
LEFT JOIN rel_parcelle USING (id_parcelle)
LEFT JOIN rel_commune USING (code_commune)
