-- uses: flat_cells
WITH known (column_name, code) AS (
    SELECT 'code_commune', code_commune FROM rel_commune
    UNION ALL SELECT 'code_departement', code_departement FROM rel_commune
    UNION ALL SELECT 'adresse_code_voie', adresse_code_voie FROM rel_voie
    UNION ALL SELECT 'code_type_local', code_type_local FROM rel_type_local
    UNION ALL SELECT 'code_nature_culture', code_nature_culture FROM rel_nature_culture
    UNION ALL SELECT 'lot_numero', lot_numero FROM rel_lot
), used AS (
    SELECT regexp_replace(column_name, '[1-5]', '') AS column_name, cleaned AS code, row_order,
           date_publication
    FROM flat_cells
)
SELECT column_name, code, count(DISTINCT row_order) AS row_count, min(row_order) AS first_row_order,
       min(date_publication) AS first_publication
FROM used ANTI JOIN known USING (column_name, code)
WHERE code IS NOT NULL
  AND column_name IN ('code_commune', 'code_departement', 'adresse_code_voie', 'code_type_local',
                      'code_nature_culture', 'lot_numero')
GROUP BY ALL
