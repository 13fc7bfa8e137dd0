-- uses: checked_departments, checked_communes, checked_streets, checked_parcels, checked_land_uses
-- uses: checked_parcel_land_uses, checked_property_types, checked_lots, checked_sales
-- uses: checked_properties, checked_property_lots
-- The candidates of all eleven tables.
SELECT 'departement' AS table_name, raw_key, '' AS raw_key2, reason FROM checked_departments
UNION ALL SELECT 'commune', raw_key, '', reason FROM checked_communes
UNION ALL SELECT 'voie', raw_key, '', reason FROM checked_streets
UNION ALL SELECT 'parcelle', raw_key, '', reason FROM checked_parcels
UNION ALL SELECT 'ref_nature_culture', raw_key, '', reason FROM checked_land_uses
UNION ALL SELECT 'parcelle_nature_culture', raw_key, raw_key2, reason FROM checked_parcel_land_uses
UNION ALL SELECT 'ref_type_local', raw_key, '', reason FROM checked_property_types
UNION ALL SELECT 'lot', raw_key, '', reason FROM checked_lots
UNION ALL SELECT 'mutation', raw_key, '', reason FROM checked_sales
UNION ALL SELECT 'bien', id_bien::VARCHAR, '', reason FROM checked_properties
UNION ALL SELECT 'lot_bien', id_bien::VARCHAR, raw_lot, reason FROM checked_property_lots
