-- uses: dim_location, dim_property, dim_land_use
-- The fact with its natural keys, but without id_fait, which numbers the rows in any order.
WITH owned AS (
    SELECT id_mutation, id_bien_src, dim_property.id_bien
    FROM dim_property JOIN rel_bien ON rel_bien.id_bien = id_bien_src
), uses AS (
    SELECT * FROM rel_parcelle_culture LEFT JOIN dim_land_use USING (code_nature_culture)
)
SELECT id_mutation, strftime(date_mutation, '%Y%m%d')::INT AS id_temps, id_localisation, id_bien,
       id_nature_culture, valeur_fonciere, numero_disposition, nature_mutation, place.id_parcelle,
       place.adresse_numero, place.adresse_suffixe, place.adresse_code_voie, id_bien_src,
       code_nature_culture
FROM rel_mutation
LEFT JOIN owned USING (id_mutation)
LEFT JOIN uses USING (id_parcelle)
LEFT JOIN dim_location AS place USING (id_parcelle)
