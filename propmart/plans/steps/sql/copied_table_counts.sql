SELECT 'commune' AS table_name, count(*) AS row_count FROM rel_commune
UNION ALL SELECT 'voie', count(*) FROM rel_voie
UNION ALL SELECT 'parcelle', count(*) FROM rel_parcelle
UNION ALL SELECT 'ref_nature_culture', count(*) FROM rel_nature_culture
UNION ALL SELECT 'parcelle_nature_culture', count(*) FROM rel_parcelle_culture
UNION ALL SELECT 'ref_type_local', count(*) FROM rel_type_local
UNION ALL SELECT 'lot', count(*) FROM rel_lot
UNION ALL SELECT 'mutation', count(*) FROM rel_mutation
UNION ALL SELECT 'bien', count(*) FROM rel_bien
UNION ALL SELECT 'lot_bien', count(*) FROM rel_lot_bien
