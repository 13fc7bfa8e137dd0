-- uses: load_sales, load_parcels, load_communes, load_properties, load_property_lots
-- The sales that a load accepts, with their place and their numbers of properties and lots.
SELECT id_mutation, date_mutation, valeur_fonciere, id_parcelle, code_commune, code_departement,
       count(DISTINCT id_bien) AS property_count, count(DISTINCT lot_numero) AS lot_count
FROM load_sales
JOIN load_parcels USING (id_parcelle)
JOIN load_communes USING (code_commune)
LEFT JOIN load_properties USING (id_mutation)
LEFT JOIN load_property_lots USING (id_bien)
GROUP BY ALL
