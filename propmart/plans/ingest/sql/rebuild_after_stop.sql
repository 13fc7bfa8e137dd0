-- uses: import_flat_file, load_departments, load_communes, load_streets, load_parcels
-- uses: load_land_uses, load_parcel_land_uses, load_property_types, load_lots, load_sales
-- uses: load_properties, load_property_lots
WITH old_keys (table_name, key) AS (
    SELECT 'commune', [code_commune] FROM rel_commune
    UNION ALL SELECT 'voie', [adresse_code_voie] FROM rel_voie
    UNION ALL SELECT 'parcelle', [id_parcelle] FROM rel_parcelle
    UNION ALL SELECT 'ref_nature_culture', [code_nature_culture] FROM rel_nature_culture
    UNION ALL SELECT 'parcelle_nature_culture', [id_parcelle, code_nature_culture]
              FROM rel_parcelle_culture
    UNION ALL SELECT 'ref_type_local', [code_type_local] FROM rel_type_local
    UNION ALL SELECT 'lot', [lot_numero] FROM rel_lot
    UNION ALL SELECT 'mutation', [id_mutation] FROM rel_mutation
    UNION ALL SELECT 'bien', [id_bien::VARCHAR] FROM rel_bien
    UNION ALL SELECT 'lot_bien', [id_bien::VARCHAR, lot_numero] FROM rel_lot_bien
), new_keys (table_name, key) AS (
    SELECT 'departement', [code_departement] FROM load_departments
    UNION ALL SELECT 'commune', [code_commune] FROM load_communes
    UNION ALL SELECT 'voie', [adresse_code_voie] FROM load_streets
    UNION ALL SELECT 'parcelle', [id_parcelle] FROM load_parcels
    UNION ALL SELECT 'ref_nature_culture', [code_nature_culture] FROM load_land_uses
    UNION ALL SELECT 'parcelle_nature_culture', [id_parcelle, code_nature_culture]
              FROM load_parcel_land_uses
    UNION ALL SELECT 'ref_type_local', [code_type_local] FROM load_property_types
    UNION ALL SELECT 'lot', [lot_numero] FROM load_lots
    UNION ALL SELECT 'mutation', [id_mutation] FROM load_sales
    UNION ALL SELECT 'bien', [id_bien::VARCHAR] FROM load_properties
    UNION ALL SELECT 'lot_bien', [id_bien::VARCHAR, lot_numero] FROM load_property_lots
), matched AS (
    SELECT table_name, old_keys.key AS old_key, new_keys.key AS new_key
    FROM old_keys FULL JOIN new_keys USING (table_name, key)
)
SELECT table_name, count(old_key) AS rows_before, count(new_key) AS rows_after,
       count(DISTINCT old_key) FILTER (new_key IS NULL) AS keys_gone,
       count(new_key) FILTER (old_key IS NULL) AS keys_new
FROM import_flat_file LEFT JOIN matched USING (table_name)
GROUP BY ALL
