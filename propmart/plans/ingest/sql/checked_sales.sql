-- uses: raw_rows, clean_rows, load_parcels, load_streets
-- The candidates for the sale table, with the reason for rejecting them, if any.
WITH candidates AS (
    SELECT clean.*, raw.id_mutation AS raw_key
    FROM raw_rows AS raw JOIN clean_rows AS clean USING (row_order)
    WHERE raw.id_mutation IS NOT NULL
    QUALIFY row_order = min(row_order) OVER (PARTITION BY raw.id_mutation)
), judged AS (
    SELECT *,
           CASE WHEN regexp_matches(invalid_columns, 'date_mutation|disposition|valeur_fonciere')
                    THEN 'invalid_value'
                WHEN id_mutation IS NULL OR id_parcelle IS NULL THEN 'missing_value'
                WHEN id_parcelle NOT IN (SELECT id_parcelle FROM load_parcels)
                    THEN 'unknown_parent'
                WHEN adresse_code_voie IS NOT NULL
                 AND adresse_code_voie NOT IN (SELECT adresse_code_voie FROM load_streets)
                    THEN 'unknown_parent'
           END AS fault
    FROM candidates
)
SELECT *, coalesce(fault, CASE WHEN row_number() OVER rivals > 1 THEN 'duplicate_key' END) AS reason
FROM judged
WINDOW rivals AS (PARTITION BY id_mutation, fault ORDER BY row_order)
