-- uses: raw_rows, clean_rows, upsert_sales, extend_dim_location
-- The fact after all releases, without the keys that are handed out in any order.
WITH owned AS (
    SELECT id_mutation AS sale, NULL::DATE AS published, id_bien AS id_bien_src,
           NULL::BIGINT AS property_row
    FROM rel_bien
    UNION ALL
    SELECT clean.id_mutation, clean.date_publication, NULL, min(row_order)
    FROM clean_rows AS clean JOIN raw_rows AS raw USING (row_order)
    WHERE NOT regexp_matches(invalid_columns, 'surface_reelle_bati|nombre_pieces_principales')
    GROUP BY clean.id_mutation, clean.date_publication,
             raw.code_type_local, raw.surface_reelle_bati, raw.nombre_pieces_principales
), uses AS (
    SELECT id_parcelle, code_nature_culture FROM rel_parcelle_culture
    UNION
    SELECT id_parcelle, code_nature_culture FROM clean_rows WHERE code_nature_culture IS NOT NULL
)
SELECT id_mutation, strftime(date_mutation, '%Y%m%d')::INT AS id_temps, id_localisation,
       valeur_fonciere, numero_disposition, nature_mutation, place.id_parcelle,
       place.adresse_numero, place.adresse_suffixe, place.adresse_code_voie, id_bien_src,
       property_row, code_nature_culture, date_publication
FROM upsert_sales
LEFT JOIN owned ON sale = id_mutation AND published IS NOT DISTINCT FROM date_publication
LEFT JOIN uses USING (id_parcelle)
LEFT JOIN extend_dim_location AS place USING (id_parcelle)
